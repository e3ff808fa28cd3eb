WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM tips)
    WHERE sender_user_id IS NOT NULL AND tip_amount_tokens BETWEEN 1 AND 9999
)
SELECT sender_user_id, window_start, count(*) AS tip_count,
       sum(tip_amount_tokens)::BIGINT AS tokens, count(DISTINCT provider_id) AS providers_tipped
FROM placed
GROUP BY sender_user_id, window_start
HAVING tip_count >= 5 OR tokens > 9999
