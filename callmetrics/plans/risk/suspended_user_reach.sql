WITH RECURSIVE dealings AS (
    SELECT owner_user_id AS a, provider_user_id AS b FROM audio_calls
    UNION
    SELECT sender_user_id, user_id FROM tips JOIN providers p ON p.id = provider_id
), neighbours AS (
    SELECT DISTINCT unnest([a, b]) AS src, unnest([b, a]) AS dst
    FROM dealings
    WHERE a IN (SELECT id FROM users) AND b IN (SELECT id FROM users)
), reach (user_id, hops, nearest_suspended_id) USING KEY (user_id) AS (
    SELECT id, 0, id FROM users WHERE lower(rtrim(status, ' ')) = 'suspended'
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_suspended_id)
    FROM reach JOIN neighbours ON src = user_id
    WHERE dst NOT IN (SELECT user_id FROM recurring.reach)
    GROUP BY dst
)
SELECT * FROM reach
