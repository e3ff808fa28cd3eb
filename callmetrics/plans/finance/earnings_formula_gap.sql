WITH payouts AS (
    SELECT provider_id, price_tokens::HUGEINT * duration_seconds AS n,
           (n * 80 // 6000)::BIGINT AS flat,
           (n // 60)::BIGINT * (100 - platform_fee_percentage) * 0.01 AS own
    FROM (SELECT DISTINCT * FROM audio_call_providers)
    JOIN providers ON id = provider_id
)
SELECT provider_id, count(*) AS legs, count(*) FILTER (flat != own) AS differing_legs,
       sum(flat)::BIGINT AS flat_payout, sum(own)::DECIMAL(38, 4) AS fee_payout,
       sum(flat - own)::DECIMAL(38, 4) AS gap
FROM payouts
WHERE own IS NOT NULL
GROUP BY ALL
