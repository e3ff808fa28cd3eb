WITH links AS (SELECT DISTINCT * FROM room_providers),
calls AS (SELECT DISTINCT * FROM audio_calls),
sent AS (SELECT DISTINCT * FROM tips),
on_provider (rule_name, provider_id) AS (
    SELECT 'FK_RoomProvider_Provider', provider_id FROM links
    UNION ALL SELECT 'FK_Tip_Provider', provider_id FROM sent
    UNION ALL
    SELECT 'FK_ACP_Provider', provider_id FROM (SELECT DISTINCT * FROM audio_call_providers)
    UNION ALL
    SELECT 'FK_PTA_Provider', provider_id
    FROM (SELECT DISTINCT tag_id, provider_id FROM tag_assignments WHERE tag_kind = 'provider')
), on_user (rule_name, user_id) AS (
    SELECT 'FK_Room_User', owner_user_id FROM rooms
    UNION ALL SELECT 'FK_RoomProvider_User', user_id FROM links
    UNION ALL SELECT 'FK_RoomMessage_User', user_id FROM (SELECT DISTINCT * FROM room_messages)
    UNION ALL SELECT 'FK_AudioCall_Owner', owner_user_id FROM calls
    UNION ALL SELECT 'FK_AudioCall_Provider', provider_user_id FROM calls
    UNION ALL SELECT 'FK_Tip_Sender', sender_user_id FROM sent
    UNION ALL SELECT rule_name, user_id FROM on_provider JOIN providers ON id = provider_id
)
SELECT user_id, rule_name, count(*) AS child_rows
FROM on_user
WHERE user_id IN (SELECT id FROM users WHERE lower(rtrim(status, ' ')) = 'deleted')
GROUP BY ALL
