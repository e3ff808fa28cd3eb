SELECT id AS user_id,
       'user' || id || '@erased0.invalid' AS email,
       (SELECT count(*) FROM members WHERE user_id = u.id) AS member_rows,
       (SELECT count(*) FROM providers WHERE user_id = u.id) AS provider_rows,
       (SELECT count(DISTINCT message_id) FROM room_messages WHERE user_id = u.id) AS messages,
       (SELECT count(DISTINCT message_id) FROM room_messages
        WHERE user_id = u.id AND deleted_at IS NULL) AS messages_hidden
FROM users u
WHERE lower(rtrim(status, ' ')) = 'deleted'
