SELECT DISTINCT r.id AS room_id, r.name AS room_name, provider_id
FROM rooms r
LEFT JOIN room_providers l ON l.room_id = r.id AND lower(rtrim(l.status, ' ')) = 'active'
