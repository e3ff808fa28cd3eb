WITH legs AS (
    SELECT provider_id AS id, count(*) AS leg_rows,
           sum(price_tokens::BIGINT * duration_seconds // 60)::BIGINT AS gross
    FROM (SELECT DISTINCT * FROM audio_call_providers)
    GROUP BY ALL
), tipped AS (
    SELECT provider_id AS id, count(*) AS tip_rows, sum(tip_amount_tokens)::BIGINT AS tokens
    FROM (SELECT DISTINCT * FROM tips)
    GROUP BY provider_id
), totals AS (
    SELECT id AS provider_id,
           coalesce(gross * (100 - platform_fee_percentage) * 0.01, 0) AS net,
           (net * coalesce(tip_rows, 1) + coalesce(tokens, 0) * coalesce(leg_rows, 1))
               ::DECIMAL(38, 4) AS reported_total,
           (net + coalesce(tokens, 0))::DECIMAL(38, 4) AS true_total
    FROM providers LEFT JOIN legs USING (id) LEFT JOIN tipped USING (id)
    WHERE user_id IN (SELECT id FROM users)
)
SELECT provider_id, reported_total, true_total, reported_total - true_total AS overstated,
       rank() OVER (ORDER BY reported_total DESC) AS reported_rank,
       rank() OVER (ORDER BY true_total DESC) AS true_rank
FROM totals
