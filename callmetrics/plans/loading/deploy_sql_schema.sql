WITH legs AS (
    SELECT *, date_diff('second', date_trunc('second', joined_at), date_trunc('second', left_at))
                  AS clock_seconds
    FROM audio_call_providers
)
SELECT 'audio_calls' AS table_name, id::VARCHAR AS row_key,
       date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))
           AS computed,
       IF(computed > 0, 1, 0) AS valid, NULL::BIGINT AS clock_earn
FROM audio_calls
UNION ALL
SELECT 'audio_call_providers', audio_call_id || '|' || provider_id,
       (price_tokens::HUGEINT * duration_seconds * 80 // (60 * 100))::BIGINT,
       IF(duration_seconds > 0, 1, 0),
       (price_tokens::HUGEINT * clock_seconds * 80 // (60 * 100))::BIGINT
FROM legs
UNION ALL
SELECT 'tips', id::VARCHAR, NULL, IF(tip_amount_tokens BETWEEN 1 AND 9999, 1, 0), NULL
FROM tips
