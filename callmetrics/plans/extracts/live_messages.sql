SELECT DISTINCT message_id, room_id, user_id, message, created_at
FROM room_messages
WHERE deleted_at IS NULL AND room_id IS NOT NULL
