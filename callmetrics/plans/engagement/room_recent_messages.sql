SELECT room_id, row_number() OVER (PARTITION BY room_id ORDER BY message_id DESC)::INT AS place,
       message_id, user_id, u.name AS author_name, message, m.created_at
FROM (SELECT DISTINCT * FROM room_messages WHERE deleted_at IS NULL AND room_id IS NOT NULL) m
LEFT JOIN users u ON u.id = m.user_id
QUALIFY place <= 20
