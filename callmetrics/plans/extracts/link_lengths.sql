SELECT room_id, provider_id, joined_at,
       date_diff('second', date_trunc('second', joined_at), date_trunc('second', left_at))
           AS seconds_in_room
FROM room_providers
