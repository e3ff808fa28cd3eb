SELECT audio_call_id, provider_id,
       ((price_tokens::BIGINT * duration_seconds // 60)
        * (100 - platform_fee_percentage) * 0.01)::DECIMAL(38, 4) AS net_tokens,
       trunc(net_tokens)::BIGINT AS whole_tokens
FROM (SELECT DISTINCT * FROM audio_call_providers)
JOIN providers ON id = provider_id
