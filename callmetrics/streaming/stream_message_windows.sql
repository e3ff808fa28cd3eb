WITH messages AS (
    SELECT DISTINCT *, IF(deleted_at IS NULL, lower(rtrim(message_type, ' ')), NULL) AS live_type
    FROM room_messages
    WHERE room_id IS NOT NULL
)
SELECT room_id, date_trunc('hour', created_at) AS window_start,
       count(*) - count(deleted_at) AS live_messages, count(deleted_at) AS deleted_messages,
       count(*) FILTER (live_type = 'gift') AS gift_messages,
       count(*) FILTER (live_type IN ('image', 'gif')) AS media_messages
FROM messages
GROUP BY ALL
