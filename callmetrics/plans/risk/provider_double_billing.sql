-- Counts the calls that cover each stretch between two consecutive leg boundaries.
WITH legs AS (SELECT * FROM audio_call_providers WHERE left_at > joined_at),
stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY provider_id ORDER BY since) AS till
    FROM (SELECT DISTINCT provider_id, unnest([joined_at, left_at]) AS since FROM legs)
), loads AS (
    SELECT s.provider_id, since, till, count(DISTINCT audio_call_id) AS calls
    FROM stretches s
    JOIN legs l ON l.provider_id = s.provider_id AND joined_at <= since AND left_at > since
    GROUP BY ALL
)
SELECT provider_id, max(calls) AS peak_calls, min(since) AS first_overlap_at,
       (sum(epoch_us(till) - epoch_us(since)) // 1000000)::BIGINT AS overlap_seconds
FROM loads
WHERE calls >= 2
GROUP BY ALL
