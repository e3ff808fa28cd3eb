SELECT provider_id, platform_fee_percentage,
       coalesce(sum((price_tokens::BIGINT * duration_seconds // 60)
                    * (100 - platform_fee_percentage) * 0.01), 0)::DECIMAL(38, 4) AS net_tokens
FROM (SELECT DISTINCT * FROM audio_call_providers)
JOIN providers ON id = provider_id
GROUP BY ALL
