SELECT provider_id, count(*) AS legs, count(DISTINCT audio_call_id) AS calls,
       coalesce(sum(duration_seconds), 0)::BIGINT AS seconds,
       coalesce(sum(price_tokens::BIGINT * duration_seconds // 60), 0)::BIGINT AS gross_tokens
FROM (SELECT DISTINCT * FROM audio_call_providers)
GROUP BY ALL
