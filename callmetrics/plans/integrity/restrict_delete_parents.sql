WITH assigned AS (
    SELECT DISTINCT tag_kind, tag_id, IF(tag_kind = 'room', room_id, provider_id) AS holder
    FROM tag_assignments
    WHERE tag_kind IN ('room', 'provider')
), on_room (rule_name, room_id) AS (
    SELECT 'FK_RoomProvider_Room', room_id FROM (SELECT DISTINCT * FROM room_providers)
    UNION ALL SELECT 'FK_RoomMessage_Room', room_id FROM (SELECT DISTINCT * FROM room_messages)
    UNION ALL SELECT 'FK_AudioCall_Room', room_id FROM (SELECT DISTINCT * FROM audio_calls)
    UNION ALL SELECT 'FK_RTA_Room', holder FROM assigned WHERE tag_kind = 'room'
), blockers (table_name, parent_id, rule_name) AS (
    SELECT 'rooms', room_id, rule_name FROM on_room
    WHERE room_id IN (SELECT id FROM rooms WHERE lower(rtrim(status, ' ')) = 'dissolved')
    UNION ALL
    SELECT 'audio_calls', audio_call_id, 'FK_ACP_Call'
    FROM (SELECT DISTINCT * FROM audio_call_providers)
    WHERE audio_call_id IN (
        SELECT id FROM audio_calls WHERE lower(rtrim(status, ' ')) = 'cancelled'
    )
    UNION ALL
    SELECT a.tag_kind || '_tag_catalog', tag_id,
           IF(a.tag_kind = 'room', 'FK_RTA_Catalog', 'FK_PTA_Tag')
    FROM assigned a JOIN tag_catalog c ON c.id = a.tag_id AND c.tag_kind = a.tag_kind
)
SELECT *, count(*) AS child_rows FROM blockers GROUP BY ALL
