SELECT sender_user_id, count(*) AS tips, coalesce(sum(tip_amount_tokens), 0)::BIGINT AS tip_tokens
FROM (SELECT DISTINCT * FROM tips WHERE sender_user_id IS NOT NULL)
GROUP BY ALL
ORDER BY tip_tokens DESC, sender_user_id
