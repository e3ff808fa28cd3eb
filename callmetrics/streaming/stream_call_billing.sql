SELECT audio_call_id, provider_id, room_id, owner_user_id, duration_seconds,
       price_tokens::BIGINT * duration_seconds // 60 AS gross_tokens,
       (price_tokens::HUGEINT * duration_seconds * 80 // 6000)::BIGINT AS artist_earn
FROM (SELECT DISTINCT * FROM audio_call_providers)
JOIN (SELECT DISTINCT * FROM audio_calls) ON id = audio_call_id
