WITH keyed (table_name, rule_name, row_key) AS (
    SELECT 'users', 'PK_User', id::VARCHAR FROM users
    UNION ALL SELECT 'members', 'PK_Member', id::VARCHAR FROM members
    UNION ALL SELECT 'providers', 'PK_Provider', id::VARCHAR FROM providers
    UNION ALL SELECT 'rooms', 'PK_Room', id::VARCHAR FROM rooms
    UNION ALL SELECT 'room_messages', 'PK_RoomMessage', message_id::VARCHAR FROM room_messages
    UNION ALL SELECT 'audio_calls', 'PK_AudioCall', id::VARCHAR FROM audio_calls
    UNION ALL SELECT 'tips', 'PK_Tip', id::VARCHAR FROM tips
    UNION ALL
    SELECT 'room_providers', 'PK_RoomProvider', room_id || '|' || provider_id FROM room_providers
    UNION ALL
    SELECT 'audio_call_providers', 'PK_AudioCallProvider', audio_call_id || '|' || provider_id
    FROM audio_call_providers
    UNION ALL
    SELECT 'provider_tag_catalog', 'PK_ProviderTagCatalog', id::VARCHAR
    FROM tag_catalog WHERE tag_kind = 'provider'
    UNION ALL
    SELECT 'room_tag_catalog', 'PK_RoomTagCatalog', id::VARCHAR
    FROM tag_catalog WHERE tag_kind = 'room'
    UNION ALL
    SELECT 'provider_tag_assignments', 'PK_ProviderTagAssignment', tag_id || '|' || provider_id
    FROM tag_assignments WHERE tag_kind = 'provider'
    UNION ALL
    SELECT 'room_tag_assignments', 'PK_RoomTagAssignment', room_id || '|' || tag_id
    FROM tag_assignments WHERE tag_kind = 'room'
)
SELECT *, (count(*) OVER (PARTITION BY rule_name, row_key))::VARCHAR AS value
FROM keyed
WHERE row_key IS NOT NULL
QUALIFY value != '1'
