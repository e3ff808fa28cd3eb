SELECT c.id AS call_id, c.room_id, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (m.user_id = c.owner_user_id) AS owner_messages
FROM audio_calls c
LEFT JOIN (SELECT * FROM room_messages WHERE deleted_at IS NULL) m
    ON m.room_id = c.room_id AND m.created_at BETWEEN c.start_time AND c.end_time
WHERE c.room_id IS NOT NULL AND c.start_time IS NOT NULL AND c.end_time IS NOT NULL
GROUP BY ALL
