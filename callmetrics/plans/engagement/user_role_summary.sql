WITH accounts AS (
    SELECT u.*, lower(rtrim(status, ' ')) AS state,
           EXISTS (FROM members m WHERE m.user_id = u.id) AS pays,
           EXISTS (FROM providers p WHERE p.user_id = u.id) AS sells
    FROM users u
)
SELECT ['none', 'member', 'provider', 'both'][1 + pays::INT + 2 * sells::INT] AS role,
       IF(state IN ('active', 'suspended', 'deleted'), state, 'unknown') AS status,
       count(*) AS accounts,
       count(*) FILTER (email_verify_status) AS email_verified,
       count(*) FILTER (phone_verify_status) AS phone_verified,
       count(*) FILTER (email_verify_status AND phone_verify_status) AS fully_verified
FROM accounts
GROUP BY 1, 2
