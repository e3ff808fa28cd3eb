-- Joins calls and tips first and sums afterwards, which is what double-counts both.
WITH spend AS (
    SELECT m.user_id, u.name AS member_name, vip_level, token_balance,
           count(DISTINCT c.id) AS total_calls_made,
           coalesce(sum(total_cost_tokens), 0)::BIGINT AS total_tokens_spent_on_calls,
           coalesce(sum(tip_amount_tokens), 0)::BIGINT AS total_tokens_spent_on_tips
    FROM (SELECT DISTINCT ON (user_id) * FROM members ORDER BY id) m
    JOIN users u ON u.id = m.user_id
    LEFT JOIN (SELECT DISTINCT * FROM audio_calls) c ON c.owner_user_id = u.id
    LEFT JOIN (SELECT DISTINCT * FROM tips) t ON t.sender_user_id = u.id
    GROUP BY ALL
)
SELECT s.*, total_tokens_spent_on_calls + total_tokens_spent_on_tips AS total_tokens_spent,
       (SELECT count(*) FROM rooms WHERE owner_user_id = s.user_id) AS total_rooms_owned,
       (SELECT count(*) FROM rooms
        WHERE owner_user_id = s.user_id AND lower(rtrim(status, ' ')) = 'active')
           AS active_rooms_owned,
       (SELECT count(DISTINCT message_id) FROM room_messages JOIN rooms r ON r.id = room_id
        WHERE owner_user_id = s.user_id AND deleted_at IS NULL) AS total_messages_in_rooms,
       (SELECT count(DISTINCT provider_id) FROM room_providers l JOIN rooms r ON r.id = room_id
        WHERE owner_user_id = s.user_id AND lower(rtrim(l.status, ' ')) = 'active')
           AS total_active_providers_in_rooms
FROM spend s
ORDER BY total_tokens_spent DESC, s.user_id
