WITH billed AS (
    SELECT audio_call_id AS id, count(*) AS leg_rows,
           sum(price_tokens::BIGINT * duration_seconds // 60)::BIGINT AS cost
    FROM (SELECT DISTINCT * FROM audio_call_providers)
    GROUP BY ALL
)
SELECT id AS call_id, coalesce(leg_rows, 0) AS legs,
       coalesce(total_cost_tokens, 0)::BIGINT AS stored_cost, coalesce(cost, 0) AS leg_cost,
       stored_cost - leg_cost AS leg_gap,
       stored_cost - coalesce(artist_earnings_total, 0) - coalesce(platform_earnings_total, 0)
           AS split_gap
FROM (SELECT DISTINCT * FROM audio_calls)
LEFT JOIN billed USING (id)
WHERE leg_gap != 0 OR split_gap != 0
