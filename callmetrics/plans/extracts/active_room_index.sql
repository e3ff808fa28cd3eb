SELECT id AS room_id, name AS room_name, created_at
FROM rooms
WHERE lower(rtrim(status, ' ')) = 'active'
ORDER BY id
