WITH served AS (
    SELECT DISTINCT c.id AS call_id, c.room_id, l.provider_id,
           EXISTS (FROM room_providers r
                   WHERE r.room_id = c.room_id AND r.provider_id = l.provider_id) AS linked,
           EXISTS (FROM providers p
                   WHERE p.id = l.provider_id AND p.user_id = c.provider_user_id) AS leads
    FROM audio_calls c
    JOIN audio_call_providers l ON l.audio_call_id = c.id
)
SELECT call_id, room_id, count(*) AS providers_on_call,
       count(*) FILTER (NOT linked) AS unlinked_providers, NOT bool_or(leads) AS lead_missing
FROM served
GROUP BY call_id, room_id
HAVING unlinked_providers > 0 OR lead_missing
