SELECT lower(rtrim(status, ' ')) AS status, lower(rtrim(service_type, ' ')) AS service_type,
       is_group, max_provider_count, count(*) AS rooms
FROM rooms
GROUP BY 1, 2, 3, 4
