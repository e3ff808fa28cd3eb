SELECT 'call' AS kind, id AS act_id, owner_user_id AS user_id, created_at,
       total_cost_tokens AS tokens
FROM audio_calls WHERE owner_user_id IS NOT NULL
UNION ALL
SELECT 'tip', id, sender_user_id, created_at, tip_amount_tokens
FROM tips WHERE sender_user_id IS NOT NULL
