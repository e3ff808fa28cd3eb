WITH refs (table_name, row_key, ref) AS (
    SELECT 'members', id::VARCHAR, ('FK_Member_User', 'user', user_id) FROM members
    UNION ALL SELECT 'providers', id::VARCHAR, ('FK_Provider_User', 'user', user_id) FROM providers
    UNION ALL SELECT 'rooms', id::VARCHAR, ('FK_Room_User', 'user', owner_user_id) FROM rooms
    UNION ALL
    SELECT 'room_providers', concat(room_id, '|', provider_id), unnest([
        ('FK_RoomProvider_Room', 'room', room_id),
        ('FK_RoomProvider_Provider', 'provider', provider_id),
        ('FK_RoomProvider_User', 'user', user_id)])
    FROM room_providers
    UNION ALL
    SELECT 'room_messages', message_id::VARCHAR, unnest([
        ('FK_RoomMessage_Room', 'room', room_id), ('FK_RoomMessage_User', 'user', user_id)])
    FROM room_messages
    UNION ALL
    SELECT 'audio_calls', id::VARCHAR, unnest([
        ('FK_AudioCall_Room', 'room', room_id),
        ('FK_AudioCall_Owner', 'user', owner_user_id),
        ('FK_AudioCall_Provider', 'user', provider_user_id)])
    FROM audio_calls
    UNION ALL
    SELECT 'audio_call_providers', concat(audio_call_id, '|', provider_id), unnest([
        ('FK_ACP_Call', 'call', audio_call_id), ('FK_ACP_Provider', 'provider', provider_id)])
    FROM audio_call_providers
    UNION ALL
    SELECT 'tips', id::VARCHAR, unnest([
        ('FK_Tip_Provider', 'provider', provider_id), ('FK_Tip_Sender', 'user', sender_user_id)])
    FROM tips
    UNION ALL
    SELECT 'provider_tag_assignments', concat(tag_id, '|', provider_id), unnest([
        ('FK_PTA_Tag', 'provider tag', tag_id), ('FK_PTA_Provider', 'provider', provider_id)])
    FROM tag_assignments WHERE tag_kind = 'provider'
    UNION ALL
    SELECT 'room_tag_assignments', concat(room_id, '|', tag_id), unnest([
        ('FK_RTA_Room', 'room', room_id), ('FK_RTA_Catalog', 'room tag', tag_id)])
    FROM tag_assignments WHERE tag_kind = 'room'
), parents (kind, id) AS (
    SELECT 'user', id FROM users
    UNION ALL SELECT 'provider', id FROM providers
    UNION ALL SELECT 'room', id FROM rooms
    UNION ALL SELECT 'call', id FROM audio_calls
    UNION ALL SELECT tag_kind || ' tag', id FROM tag_catalog
)
SELECT table_name, ref[1] AS rule_name, row_key, ref[3]::VARCHAR AS value
FROM refs
ANTI JOIN parents ON kind = ref[2] AND id = ref[3]
WHERE ref[3] IS NOT NULL
