SELECT room_id, count(DISTINCT id) AS calls, count(DISTINCT owner_user_id) AS payers,
       count(DISTINCT provider_user_id) AS lead_providers
FROM audio_calls
GROUP BY ALL
