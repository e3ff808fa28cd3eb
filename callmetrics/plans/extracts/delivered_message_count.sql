SELECT count(*) AS delivered_rows FROM room_messages
