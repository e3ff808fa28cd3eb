WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY room_id) AS size
    FROM (
        SELECT DISTINCT room_id, user_id FROM room_messages
        WHERE deleted_at IS NULL AND user_id IS NOT NULL
    )
    QUALIFY size >= 5
)
SELECT a.room_id AS room_a, b.room_id AS room_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a
JOIN audiences b ON a.user_id = b.user_id AND a.room_id < b.room_id
GROUP BY a.room_id, b.room_id, a.size, b.size
HAVING similarity >= 0.5
