WITH paid AS (
    SELECT owner_user_id AS payer, total_cost_tokens AS tokens
    FROM (SELECT DISTINCT * FROM audio_calls)
    UNION ALL
    SELECT sender_user_id, tip_amount_tokens FROM (SELECT DISTINCT * FROM tips)
), spends AS (
    SELECT vip_level, token_balance,
           (SELECT coalesce(sum(tokens), 0) FROM paid WHERE payer = user_id)::BIGINT AS spend
    FROM (SELECT DISTINCT ON (user_id) * FROM members ORDER BY id)
    WHERE user_id IN (SELECT id FROM users)
)
SELECT vip_level, count(*) AS member_count, count(*) FILTER (spend > 0) AS spenders,
       sum(spend)::BIGINT AS total_spend, coalesce(sum(token_balance), 0)::BIGINT AS total_balance,
       list(spend ORDER BY spend)[(count(*) + 1) // 2] AS median_spend,
       list(spend ORDER BY spend)[(9 * count(*) + 9) // 10] AS p90_spend
FROM spends
GROUP BY vip_level
