SELECT audio_call_id, sum(duration_seconds)::BIGINT AS billed_seconds
FROM (SELECT DISTINCT * FROM audio_call_providers)
GROUP BY ALL
