WITH highest (target_table, id) AS (
    SELECT 'users', max(id) FROM users
    UNION ALL SELECT 'members', max(id) FROM members
    UNION ALL SELECT 'providers', max(id) FROM providers
    UNION ALL SELECT 'rooms', max(id) FROM rooms
    UNION ALL SELECT 'room_messages', max(message_id) FROM room_messages
    UNION ALL SELECT 'audio_calls', max(id) FROM audio_calls
    UNION ALL SELECT 'tips', max(id) FROM tips
    UNION ALL SELECT 'provider_tag_catalog', max(id) FROM tag_catalog WHERE tag_kind = 'provider'
    UNION ALL SELECT 'room_tag_catalog', max(id) FROM tag_catalog WHERE tag_kind = 'room'
)
SELECT seq_no, target_table,
       coalesce(id, 0) + row_number() OVER (PARTITION BY target_table ORDER BY seq_no) AS new_id
FROM (SELECT DISTINCT seq_no, target_table FROM inbound_rows WHERE batch_kind = 'insert')
JOIN highest USING (target_table)
