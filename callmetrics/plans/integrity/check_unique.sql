WITH keyed (table_name, rule_name, row_key, value) AS (
    SELECT 'users', 'UQ_User_Email', id::VARCHAR, email FROM users
    UNION ALL SELECT 'members', 'UQ_Member_User', id::VARCHAR, user_id::VARCHAR FROM members
    UNION ALL SELECT 'providers', 'UQ_Provider_User', id::VARCHAR, user_id::VARCHAR FROM providers
    UNION ALL
    SELECT 'provider_tag_catalog', 'UQ_ProviderTagCatalog', id::VARCHAR, name
    FROM tag_catalog WHERE tag_kind = 'provider'
    UNION ALL
    SELECT 'room_tag_catalog', 'UQ_RoomTagCatalog', id::VARCHAR, name
    FROM tag_catalog WHERE tag_kind = 'room'
)
SELECT * FROM keyed
QUALIFY count(value) OVER (PARTITION BY rule_name, lower(rtrim(value, ' '))) > 1
