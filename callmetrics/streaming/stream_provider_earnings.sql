WITH events AS (
    SELECT DISTINCT * FROM audio_call_providers
    UNION ALL BY NAME
    SELECT DISTINCT * FROM tips
)
SELECT provider_id, count(DISTINCT audio_call_id) AS total_calls,
       (coalesce(sum(duration_seconds), 0) // 60)::BIGINT AS total_call_minutes,
       coalesce(sum((price_tokens::BIGINT * duration_seconds // 60)
                    * (100 - platform_fee_percentage) * 0.01), 0)::DECIMAL(38, 4)
           AS total_call_earnings,
       coalesce(sum(tip_amount_tokens), 0)::BIGINT AS total_tips_received,
       (total_call_earnings + total_tips_received)::DECIMAL(38, 4) AS grand_total_earnings
FROM events
JOIN providers p ON p.id = provider_id
GROUP BY provider_id
