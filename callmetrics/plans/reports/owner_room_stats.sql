WITH owners AS (
    SELECT owner_user_id AS owner, count(*) AS owned,
           count(*) FILTER (lower(rtrim(status, ' ')) = 'active') AS open
    FROM rooms
    GROUP BY ALL
)
SELECT owner AS user_id, owned AS total_rooms_owned, open AS active_rooms_owned,
       (SELECT count(DISTINCT message_id) FROM room_messages m JOIN rooms r ON r.id = m.room_id
        WHERE r.owner_user_id IS NOT DISTINCT FROM owner AND deleted_at IS NULL)
           AS total_messages_in_rooms,
       (SELECT count(DISTINCT provider_id) FROM room_providers l JOIN rooms r ON r.id = l.room_id
        WHERE r.owner_user_id IS NOT DISTINCT FROM owner AND lower(rtrim(l.status, ' ')) = 'active')
           AS total_active_providers_in_rooms
FROM owners
