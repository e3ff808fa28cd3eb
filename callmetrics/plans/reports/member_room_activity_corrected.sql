WITH calls AS (SELECT DISTINCT * FROM audio_calls),
sent AS (SELECT DISTINCT * FROM tips),
spend AS (
    SELECT m.user_id, u.name AS member_name, vip_level, token_balance,
           (SELECT count(*) FROM calls WHERE owner_user_id = u.id) AS total_calls_made,
           (SELECT coalesce(sum(total_cost_tokens), 0) FROM calls
            WHERE owner_user_id = u.id)::BIGINT AS total_tokens_spent_on_calls,
           (SELECT coalesce(sum(tip_amount_tokens), 0) FROM sent
            WHERE sender_user_id = u.id)::BIGINT AS total_tokens_spent_on_tips
    FROM (SELECT DISTINCT ON (user_id) * FROM members ORDER BY id) m
    JOIN users u ON u.id = m.user_id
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
