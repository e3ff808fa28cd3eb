WITH legs AS (
    SELECT provider_id, row_number() OVER () AS leg
    FROM (SELECT DISTINCT * FROM audio_call_providers)
)
SELECT p.id AS provider_id, count(DISTINCT leg) AS legs, count(DISTINCT t.id) AS tips,
       count(*) AS joined_rows
FROM providers p
LEFT JOIN legs l ON l.provider_id = p.id
LEFT JOIN (SELECT DISTINCT * FROM tips) t ON t.provider_id = p.id
GROUP BY p.id
