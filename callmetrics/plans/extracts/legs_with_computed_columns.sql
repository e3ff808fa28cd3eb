SELECT audio_call_id, provider_id, duration_seconds,
       (price_tokens::HUGEINT * duration_seconds * 80 // 6000)::BIGINT AS artist_earn,
       date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))
           AS call_seconds
FROM (SELECT DISTINCT * FROM audio_call_providers)
LEFT JOIN (SELECT DISTINCT * FROM audio_calls) ON id = audio_call_id
