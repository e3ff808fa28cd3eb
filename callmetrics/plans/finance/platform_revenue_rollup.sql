WITH labelled AS (
    SELECT c.*, coalesce(strftime(start_time, '%Y-%m'), 'unknown') AS m,
           IF(lower(rtrim(r.service_type, ' ')) IN ('public', 'private', 'premium'),
              lower(rtrim(r.service_type, ' ')), 'unknown') AS t,
           coalesce(nullif(upper(rtrim(u.country_code, ' ')), ''), 'unknown') AS k
    FROM (SELECT DISTINCT * FROM audio_calls) c
    LEFT JOIN rooms r ON r.id = c.room_id
    LEFT JOIN users u ON u.id = c.owner_user_id
)
SELECT coalesce(m, 'all') AS month, coalesce(t, 'all') AS room_type, coalesce(k, 'all') AS country,
       count(*) AS calls, count(DISTINCT owner_user_id) AS payers,
       coalesce(sum(total_cost_tokens), 0)::BIGINT AS cost_tokens,
       coalesce(sum(artist_earnings_total), 0)::BIGINT AS artist_tokens,
       coalesce(sum(platform_earnings_total), 0)::BIGINT AS platform_tokens
FROM labelled
GROUP BY ROLLUP (m, t, k)
HAVING count(*) > 0
