SELECT DISTINCT id, start_time, end_time,
       date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))
           AS duration_seconds
FROM audio_calls
WHERE end_time IS NOT NULL
