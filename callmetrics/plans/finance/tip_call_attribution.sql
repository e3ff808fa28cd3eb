SELECT DISTINCT ON (t.id) t.id AS tip_id, c.id AS call_id,
       CASE WHEN c.id IS NULL THEN 'none'
            WHEN c.end_time IS NULL OR c.end_time >= t.created_at THEN 'during'
            ELSE 'after' END AS timing,
       date_diff('second', date_trunc('second', c.start_time), date_trunc('second', t.created_at))
           AS seconds_since_start
FROM tips t
LEFT JOIN providers p ON p.id = t.provider_id
LEFT JOIN audio_calls c
    ON c.owner_user_id = t.sender_user_id AND c.provider_user_id = p.user_id
    AND c.start_time <= t.created_at
ORDER BY c.start_time DESC, c.id DESC
