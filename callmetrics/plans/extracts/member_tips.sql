SELECT DISTINCT user_id, t.id AS tip_id, tip_amount_tokens
FROM members
LEFT JOIN tips t ON sender_user_id = user_id
WHERE user_id IS NOT NULL
