WITH candidates (table_name, parent_id) AS (
    SELECT 'rooms', id FROM rooms WHERE lower(rtrim(status, ' ')) = 'dissolved'
    UNION ALL SELECT 'audio_calls', id FROM audio_calls WHERE lower(rtrim(status, ' ')) = 'cancelled'
    UNION ALL SELECT tag_kind || '_tag_catalog', id FROM tag_catalog
              WHERE tag_kind IN ('room', 'provider')
), referred (table_name, parent_id) AS (
    SELECT 'rooms', room_id FROM room_providers
    UNION SELECT 'rooms', room_id FROM room_messages
    UNION SELECT 'rooms', room_id FROM audio_calls
    UNION SELECT 'rooms', room_id FROM tag_assignments WHERE tag_kind = 'room'
    UNION SELECT 'audio_calls', audio_call_id FROM audio_call_providers
    UNION SELECT tag_kind || '_tag_catalog', tag_id FROM tag_assignments
)
SELECT c.table_name, c.parent_id,
       IF(count(r.parent_id) > 0, 'blocked', 'deleted') AS outcome,
       count(*) - count(r.parent_id) AS rows_removed
FROM candidates c
LEFT JOIN referred r ON r.table_name = c.table_name AND r.parent_id = c.parent_id
GROUP BY c.table_name, c.parent_id
