WITH billed AS (
    SELECT provider_id AS id, (sum(duration_seconds) // 60)::BIGINT AS minutes
    FROM (SELECT DISTINCT * FROM audio_call_providers)
    GROUP BY ALL
)
SELECT id AS provider_id, p.total_minutes::BIGINT AS stored_minutes,
       coalesce(minutes, 0) AS total_minutes,
       p.total_minutes IS DISTINCT FROM coalesce(minutes, 0) AS changed
FROM providers p
LEFT JOIN billed USING (id)
