WITH calls AS (
    SELECT DISTINCT *, coalesce(lower(rtrim(status, ' ')), '') AS outcome FROM audio_calls
), counted AS (
    SELECT *,
           count(*) FILTER (outcome = 'ended') OVER (PARTITION BY provider_user_id, owner_user_id)
               AS ended_together
    FROM calls
)
SELECT provider_user_id,
       count(*) FILTER (outcome = 'active') AS active_calls,
       count(*) FILTER (outcome = 'ended') AS ended_calls,
       count(*) FILTER (outcome = 'missed') AS missed_calls,
       count(*) FILTER (outcome = 'cancelled') AS cancelled_calls,
       count(*) FILTER (outcome NOT IN ('active', 'ended', 'missed', 'cancelled')) AS other_calls,
       missed_calls / count(*) AS missed_share,
       avg(date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)))
           FILTER (outcome = 'ended') AS mean_seconds,
       count(DISTINCT owner_user_id) FILTER (ended_together >= 2) AS returning_payers
FROM counted
WHERE provider_user_id IS NOT NULL
GROUP BY provider_user_id
