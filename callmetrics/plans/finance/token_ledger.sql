WITH entries (entry_type, source_id, user_id, entry_at, tokens) AS (
    SELECT 'call_paid', id, owner_user_id, created_at, -total_cost_tokens::BIGINT FROM audio_calls
    UNION
    SELECT 'call_earned', id, provider_user_id, created_at, artist_earnings_total FROM audio_calls
    UNION
    SELECT 'tip_sent', id, sender_user_id, created_at, -tip_amount_tokens::BIGINT FROM tips
    UNION
    SELECT 'tip_received', t.id, p.user_id, t.created_at, tip_amount_tokens
    FROM tips t JOIN providers p ON p.id = t.provider_id
)
SELECT *,
       (sum(tokens) OVER (PARTITION BY user_id ORDER BY entry_at, entry_type, source_id))::BIGINT
           AS running_net
FROM entries
WHERE user_id IS NOT NULL AND tokens != 0
