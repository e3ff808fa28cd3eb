WITH stays AS (
    SELECT room_id, provider_id, joined_at, coalesce(left_at, 'infinity') AS gone_at
    FROM room_providers
    WHERE gone_at > joined_at
), loads AS (
    SELECT a.room_id, a.joined_at, count(DISTINCT b.provider_id) AS present
    FROM stays a
    JOIN stays b ON b.room_id = a.room_id AND b.joined_at <= a.joined_at AND b.gone_at > a.joined_at
    GROUP BY ALL
)
SELECT room_id, max_provider_count, max(present) AS peak_providers,
       min(joined_at) AS first_breach_at
FROM loads
JOIN rooms ON id = room_id
WHERE present > max_provider_count
GROUP BY ALL
