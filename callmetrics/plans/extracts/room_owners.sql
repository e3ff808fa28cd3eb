SELECT r.id AS room_id, r.name AS room_name, owner_user_id, u.name AS owner_name
FROM rooms r JOIN users u ON u.id = owner_user_id
