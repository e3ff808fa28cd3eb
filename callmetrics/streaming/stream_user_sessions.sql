WITH acts (kind, id, user_id, created_at, tokens) AS (
    SELECT 'message', message_id, user_id, created_at, 0 FROM room_messages
    UNION SELECT 'call', id, owner_user_id, created_at, total_cost_tokens FROM audio_calls
    UNION SELECT 'tip', id, sender_user_id, created_at, tip_amount_tokens FROM tips
), marked AS (
    SELECT *,
           coalesce(created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
                                 + INTERVAL 30 MINUTE, true) AS opens
    FROM acts
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY created_at) AS visit FROM marked
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) FILTER (kind = 'message') AS messages, count(*) FILTER (kind = 'call') AS calls,
       count(*) FILTER (kind = 'tip') AS tips, coalesce(sum(tokens), 0)::BIGINT AS tokens_spent
FROM numbered
GROUP BY user_id, visit
