WITH calls AS (SELECT DISTINCT * FROM audio_calls),
sent AS (SELECT DISTINCT * FROM tips),
spend AS (
    SELECT m.user_id, u.name AS member_name, vip_level, token_balance,
           (SELECT count(*) FROM calls WHERE owner_user_id = u.id) AS total_calls_made,
           (SELECT coalesce(sum(total_cost_tokens), 0) FROM calls
            WHERE owner_user_id = u.id)::BIGINT AS total_tokens_spent_on_calls,
           (SELECT coalesce(sum(tip_amount_tokens), 0) FROM sent
            WHERE sender_user_id = u.id)::BIGINT AS total_tokens_spent_on_tips
    FROM (SELECT DISTINCT ON (user_id) * FROM members ORDER BY id) m
    JOIN users u ON u.id = m.user_id
)
SELECT *, total_tokens_spent_on_calls + total_tokens_spent_on_tips AS total_tokens_spent
FROM spend
