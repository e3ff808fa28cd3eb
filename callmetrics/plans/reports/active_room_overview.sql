SELECT r.id AS room_id, r.name AS room_name, r.service_type, u.name AS owner_name,
       r.max_provider_count,
       (SELECT count(DISTINCT provider_id) FROM room_providers l
        WHERE l.room_id = r.id AND lower(rtrim(l.status, ' ')) = 'active') AS active_provider_count,
       (SELECT count(DISTINCT message_id) FROM room_messages m
        WHERE m.room_id = r.id AND m.deleted_at IS NULL) AS total_messages,
       (SELECT string_agg(c.name, ', ' ORDER BY c.name) FROM tag_catalog c
        WHERE c.tag_kind = 'room' AND c.id IN (
            SELECT tag_id FROM tag_assignments a WHERE a.tag_kind = 'room' AND a.room_id = r.id
        )) AS room_tags,
       r.created_at
FROM rooms r
JOIN users u ON u.id = r.owner_user_id
WHERE lower(rtrim(r.status, ' ')) = 'active'
ORDER BY r.id
