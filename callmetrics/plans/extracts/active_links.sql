SELECT room_id, provider_id, user_id, joined_at, left_at
FROM room_providers
WHERE lower(rtrim(status, ' ')) = 'active'
