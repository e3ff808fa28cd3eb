SELECT 'members' AS table_name, 'CK_Member_Tokens' AS rule_name, id::VARCHAR AS row_key,
       token_balance::VARCHAR AS value
FROM members WHERE token_balance < 0
UNION ALL
SELECT 'members', 'CK_Member_VIP', id::VARCHAR, vip_level::VARCHAR FROM members WHERE vip_level < 0
UNION ALL
SELECT 'providers', 'CK_Provider_Rating', id::VARCHAR, rating::VARCHAR
FROM providers WHERE rating NOT BETWEEN 0 AND 5
UNION ALL
SELECT 'providers', 'CK_Provider_Fee', id::VARCHAR, platform_fee_percentage::VARCHAR
FROM providers WHERE platform_fee_percentage NOT BETWEEN 0 AND 100
