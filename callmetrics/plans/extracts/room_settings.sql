SELECT id AS room_id, name AS room_name, service_type, max_provider_count,
       service_fee > 0 AS charges_fee
FROM rooms
