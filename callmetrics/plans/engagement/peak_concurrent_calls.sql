-- Cuts each call at midnight, then counts the pieces that cover each piece's start.
WITH days AS (
    SELECT DISTINCT id, start_time, end_time,
           unnest(range(date_trunc('day', start_time)::TIMESTAMP, end_time, INTERVAL 1 DAY))
               AS midnight
    FROM audio_calls
    WHERE end_time > start_time
), loads AS (
    SELECT a.midnight, a.id, greatest(a.start_time, a.midnight) AS moment, count(*) AS running
    FROM days a
    JOIN days b
        ON b.midnight = a.midnight AND b.start_time <= greatest(a.start_time, a.midnight)
        AND b.end_time > greatest(a.start_time, a.midnight)
    GROUP BY ALL
)
SELECT midnight::DATE AS day, count(*) AS running_calls, max(running) AS peak_calls,
       first(moment ORDER BY running DESC, moment) AS peak_at
FROM loads
GROUP BY midnight
