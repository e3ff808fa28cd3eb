WITH entries AS (
    SELECT provider_id, created_at, 1 AS leg, price_tokens::BIGINT * duration_seconds // 60 AS gross
    FROM (SELECT DISTINCT * FROM audio_call_providers)
    UNION ALL BY NAME
    SELECT provider_id, created_at, tip_amount_tokens FROM (SELECT DISTINCT * FROM tips)
), months AS (
    SELECT provider_id, date_trunc('month', e.created_at)::DATE AS month, count(leg) AS legs,
           coalesce(sum(gross), 0)::BIGINT AS gross_tokens,
           coalesce(sum(gross * (100 - platform_fee_percentage) * 0.01), 0)::DECIMAL(38, 4)
               AS call_earnings,
           (gross_tokens - call_earnings)::DECIMAL(38, 4) AS fee_tokens,
           coalesce(sum(tip_amount_tokens), 0)::BIGINT AS tip_tokens,
           (call_earnings + tip_tokens)::DECIMAL(38, 4) AS payout
    FROM entries e
    JOIN providers ON id = provider_id
    GROUP BY provider_id, month
)
SELECT *, sum(payout) OVER (PARTITION BY provider_id ORDER BY month) AS payout_to_date FROM months
