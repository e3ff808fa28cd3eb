SELECT DISTINCT a.tag_kind, IF(a.tag_kind = 'room', room_id, provider_id) AS entity_id, tag_id,
       c.name AS tag_name
FROM tag_assignments a
JOIN tag_catalog c ON c.id = a.tag_id AND c.tag_kind = a.tag_kind
WHERE a.tag_kind IN ('room', 'provider')
