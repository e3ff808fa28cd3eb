SELECT owner_user_id, count(*) AS rooms,
       count(DISTINCT id) FILTER (lower(rtrim(status, ' ')) = 'active') AS active_rooms
FROM rooms
GROUP BY ALL
