SELECT r.id AS room_id, r.name AS room_name, count(DISTINCT message_id) AS total_messages,
       count(DISTINCT user_id) AS authors, max(message_id) AS last_message_id,
       arg_max(m.created_at, message_id) AS last_message_at
FROM rooms r
LEFT JOIN (SELECT * FROM room_messages WHERE deleted_at IS NULL) m ON m.room_id = r.id
WHERE lower(rtrim(r.status, ' ')) = 'active'
GROUP BY r.id, r.name
