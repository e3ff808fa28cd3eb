WITH sellers AS (SELECT id FROM providers WHERE user_id IN (SELECT id FROM users)),
open_rooms AS (
    SELECT id FROM rooms
    WHERE lower(rtrim(status, ' ')) = 'active' AND owner_user_id IN (SELECT id FROM users)
),
buyers AS (SELECT id FROM users WHERE id IN (SELECT user_id FROM members))
SELECT 'provider_earnings' AS report, (SELECT count(*) FROM sellers) AS row_count,
       count(DISTINCT (provider_id, audio_call_id)) AS activity
FROM audio_call_providers WHERE provider_id IN (FROM sellers)
UNION ALL
SELECT 'active_room_overview', (SELECT count(*) FROM open_rooms), count(DISTINCT message_id)
FROM room_messages WHERE deleted_at IS NULL AND room_id IN (FROM open_rooms)
UNION ALL
SELECT 'member_room_activity', (SELECT count(*) FROM buyers), count(DISTINCT id)
FROM audio_calls WHERE owner_user_id IN (FROM buyers)
