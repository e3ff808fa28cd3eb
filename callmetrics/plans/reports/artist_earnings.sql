SELECT audio_call_id, provider_id, price_tokens, duration_seconds,
       (price_tokens::HUGEINT * duration_seconds * 80 // (60 * 100))::BIGINT AS artist_earn
FROM audio_call_providers
