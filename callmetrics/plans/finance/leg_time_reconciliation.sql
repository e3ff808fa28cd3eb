SELECT audio_call_id, provider_id, joined_at, duration_seconds AS billed_seconds,
       date_diff('second', date_trunc('second', joined_at), date_trunc('second', left_at))
           AS clock_seconds,
       coalesce(joined_at < start_time, false) OR coalesce(left_at > end_time, false)
           AS outside_call
FROM (SELECT DISTINCT * FROM audio_call_providers)
LEFT JOIN (SELECT DISTINCT * FROM audio_calls) ON id = audio_call_id
WHERE outside_call OR billed_seconds != clock_seconds
