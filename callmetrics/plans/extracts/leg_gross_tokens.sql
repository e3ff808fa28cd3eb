SELECT audio_call_id, provider_id, duration_seconds::BIGINT // 60 AS minutes,
       price_tokens::BIGINT * duration_seconds // 60 AS gross_tokens
FROM audio_call_providers
