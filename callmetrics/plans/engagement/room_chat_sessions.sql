WITH marked AS (
    SELECT room_id, user_id, created_at,
           coalesce(created_at > lag(created_at) OVER (PARTITION BY room_id ORDER BY created_at)
                                 + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM room_messages WHERE deleted_at IS NULL AND room_id IS NOT NULL)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY room_id ORDER BY created_at)::BIGINT AS session_no
    FROM marked
)
SELECT room_id, session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS messages, count(DISTINCT user_id) AS authors
FROM numbered
GROUP BY ALL
