SELECT room_id, string_agg(name, ', ' ORDER BY name) AS room_tags
FROM (SELECT DISTINCT room_id, tag_id FROM tag_assignments WHERE tag_kind = 'room')
JOIN tag_catalog ON id = tag_id AND tag_kind = 'room'
GROUP BY ALL
