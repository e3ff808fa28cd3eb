SELECT r.id AS room_id, max(m.created_at) FILTER (deleted_at IS NULL) AS last_message_at
FROM rooms r
LEFT JOIN room_messages m ON m.room_id = r.id
GROUP BY r.id
