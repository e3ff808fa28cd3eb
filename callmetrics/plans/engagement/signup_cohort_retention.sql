WITH acts AS (
    SELECT user_id, created_at FROM room_messages
    UNION ALL SELECT owner_user_id, created_at FROM audio_calls
    UNION ALL SELECT sender_user_id, created_at FROM tips
), cohorts AS (
    SELECT id AS user_id, date_trunc('week', created_at)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', created_at)) AS cohort_size
    FROM users
)
SELECT cohort_week, ((created_at::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM acts
JOIN cohorts USING (user_id)
WHERE created_at >= cohort_week
GROUP BY cohort_week, weeks_since, cohort_size
