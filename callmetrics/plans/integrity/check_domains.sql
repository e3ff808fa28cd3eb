WITH cells (table_name, rule_name, row_key, value, allowed) AS (
    SELECT 'users', 'CK_User_Status', id::VARCHAR, status, ['active', 'suspended', 'deleted']
    FROM users
    UNION ALL
    SELECT 'users', 'CK_User_Type', id::VARCHAR, type, ['user', 'admin'] FROM users
    UNION ALL
    SELECT 'rooms', 'CK_Room_Status', id::VARCHAR, status, ['active', 'closed', 'dissolved']
    FROM rooms
    UNION ALL
    SELECT 'rooms', 'CK_Room_ServiceType', id::VARCHAR, service_type,
           ['public', 'private', 'premium']
    FROM rooms
    UNION ALL
    SELECT 'room_providers', 'CK_RoomProvider_Status', concat(room_id, '|', provider_id), status,
           ['active', 'inactive', 'removed']
    FROM room_providers
    UNION ALL
    SELECT 'room_messages', 'CK_RoomMessage_Type', message_id::VARCHAR, message_type,
           ['text', 'image', 'gif', 'gift', 'system']
    FROM room_messages
    UNION ALL
    SELECT 'audio_calls', 'CK_AudioCall_Status', id::VARCHAR, status,
           ['active', 'ended', 'missed', 'cancelled']
    FROM audio_calls
    UNION ALL
    SELECT 'tips', 'CK_Tip_Type', id::VARCHAR, tip_type, ['coins', 'gift', 'super_gift'] FROM tips
)
SELECT * EXCLUDE allowed FROM cells WHERE NOT list_contains(allowed, lower(rtrim(value, ' ')))
