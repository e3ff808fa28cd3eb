SELECT provider_id, price AS list_price,
       count(*) FILTER (price_tokens < price) AS legs_below,
       count(*) FILTER (price_tokens = price) AS legs_at,
       count(*) FILTER (price_tokens > price) AS legs_above,
       coalesce(sum(price_tokens::BIGINT * duration_seconds // 60), 0)::BIGINT AS billed_tokens,
       coalesce(sum(price::BIGINT * duration_seconds // 60), 0)::BIGINT AS list_tokens
FROM (SELECT DISTINCT * FROM audio_call_providers)
JOIN providers ON id = provider_id
WHERE price IS NOT NULL AND price_tokens IS NOT NULL
GROUP BY ALL
