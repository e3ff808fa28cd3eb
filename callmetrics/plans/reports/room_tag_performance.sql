WITH tagged AS (
    SELECT DISTINCT tag_id, room_id FROM tag_assignments
    WHERE tag_kind = 'room' AND room_id IN (SELECT id FROM rooms)
), trade AS (
    SELECT tag_id, count(*) AS calls, sum(total_cost_tokens) AS tokens,
           count(DISTINCT owner_user_id) AS payers
    FROM tagged JOIN (SELECT DISTINCT * FROM audio_calls) USING (room_id)
    GROUP BY ALL
)
SELECT c.id AS tag_id, c.name AS tag_name,
       (SELECT count(*) FROM tagged t WHERE t.tag_id = c.id) AS room_count,
       (SELECT count(DISTINCT message_id) FROM tagged t JOIN room_messages USING (room_id)
        WHERE t.tag_id = c.id AND deleted_at IS NULL) AS live_messages,
       coalesce(calls, 0) AS calls, coalesce(tokens, 0)::BIGINT AS call_tokens,
       coalesce(payers, 0) AS payers
FROM tag_catalog c
LEFT JOIN trade ON trade.tag_id = c.id
WHERE c.tag_kind = 'room'
