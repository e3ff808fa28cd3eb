WITH cells (table_name, row_key, cell) AS (
    SELECT 'users', id::VARCHAR, unnest([
        ('name', name, 100), ('email', email, 255), ('password', password, 255),
        ('status', status, 20), ('type', type, 20), ('country_code', country_code, 10),
        ('phone', phone, 30)])
    FROM users
    UNION ALL
    SELECT 'members', id::VARCHAR, ('nickname', nickname, 100) FROM members
    UNION ALL
    SELECT 'providers', id::VARCHAR, unnest([
        ('display_name', display_name, 100), ('service_type', service_type, 20),
        ('avatar_url', avatar_url, 500)])
    FROM providers
    UNION ALL
    SELECT 'rooms', id::VARCHAR, unnest([
        ('name', name, 200), ('status', status, 20), ('service_type', service_type, 20)])
    FROM rooms
    UNION ALL
    SELECT 'room_providers', concat(room_id, '|', provider_id), ('status', status, 20)
    FROM room_providers
    UNION ALL
    SELECT 'room_messages', message_id::VARCHAR, unnest([
        ('media', media, 500), ('message_type', message_type, 20), ('gift_data', gift_data, 500)])
    FROM room_messages
    UNION ALL
    SELECT 'audio_calls', id::VARCHAR, ('status', status, 20) FROM audio_calls
    UNION ALL
    SELECT 'tips', id::VARCHAR, ('tip_type', tip_type, 20) FROM tips
    UNION ALL
    SELECT 'provider_tag_catalog', id::VARCHAR, unnest([
        ('name', name, 50), ('display_name', display_name, 100), ('description', description, 255),
        ('color', color, 20), ('category', category, 50)])
    FROM tag_catalog WHERE tag_kind = 'provider'
    UNION ALL
    SELECT 'room_tag_catalog', id::VARCHAR, ('name', name, 50)
    FROM tag_catalog WHERE tag_kind = 'room'
)
SELECT table_name, 'LEN_' || cell[1] AS rule_name, row_key, cell[2] AS value
FROM cells
WHERE length(rtrim(cell[2], ' ')) > cell[3]
