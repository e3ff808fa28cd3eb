WITH held AS (
    SELECT owner_user_id AS id FROM rooms
    UNION SELECT user_id FROM room_providers
    UNION SELECT user_id FROM room_messages
    UNION SELECT unnest([owner_user_id, provider_user_id]) FROM audio_calls
    UNION SELECT sender_user_id FROM tips
    UNION
    SELECT user_id FROM providers WHERE id IN (
        SELECT provider_id FROM room_providers
        UNION SELECT provider_id FROM audio_call_providers
        UNION SELECT provider_id FROM tips
        UNION SELECT provider_id FROM tag_assignments WHERE tag_kind = 'provider'
    )
)
SELECT u.id AS user_id, IF(held.id IS NULL, 'deleted', 'blocked') AS outcome,
       (SELECT count(*) FROM members m WHERE m.user_id = u.id AND held.id IS NULL)
           AS members_removed,
       (SELECT count(*) FROM providers p WHERE p.user_id = u.id AND held.id IS NULL)
           AS providers_removed
FROM users u
LEFT JOIN held ON held.id = u.id
WHERE lower(rtrim(u.status, ' ')) = 'deleted'
