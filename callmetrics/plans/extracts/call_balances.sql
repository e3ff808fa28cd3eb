WITH sides AS (
    SELECT unnest([owner_user_id, provider_user_id]) AS user_id,
           unnest([total_cost_tokens, 0]) AS paid, unnest([0, artist_earnings_total]) AS earned
    FROM (SELECT DISTINCT * FROM audio_calls)
)
SELECT user_id, coalesce(sum(paid), 0)::BIGINT AS tokens_paid,
       coalesce(sum(earned), 0)::BIGINT AS tokens_earned
FROM sides
WHERE user_id IS NOT NULL
GROUP BY ALL
