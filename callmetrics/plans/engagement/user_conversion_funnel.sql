WITH chatted AS (
    SELECT id, created_at,
           (SELECT min(m.created_at) FROM room_messages m
            WHERE m.user_id = u.id AND m.created_at >= u.created_at) AS chatted_at
    FROM users u
), called AS (
    SELECT *,
           (SELECT min(c.created_at) FROM audio_calls c
            WHERE c.owner_user_id = u.id AND lower(rtrim(c.status, ' ')) = 'ended'
              AND c.created_at >= chatted_at) AS called_at
    FROM chatted u
), tipped AS (
    SELECT *,
           (SELECT min(t.created_at) FROM tips t
            WHERE t.sender_user_id = u.id AND t.created_at >= called_at) AS tipped_at
    FROM called u
)
SELECT date_trunc('month', created_at)::DATE AS signup_month, count(*) AS signed_up,
       count(chatted_at) AS chatted, count(called_at) AS called, count(tipped_at) AS tipped
FROM tipped
GROUP BY ALL
