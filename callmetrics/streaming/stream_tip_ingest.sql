SELECT DISTINCT id, provider_id, sender_user_id, tip_amount_tokens,
       CASE WHEN provider_id IS NULL OR sender_user_id IS NULL OR tip_type IS NULL
                 OR tip_amount_tokens IS NULL THEN 'missing_value'
            WHEN tip_amount_tokens NOT BETWEEN 1 AND 9999 THEN 'bad_amount'
            WHEN lower(rtrim(tip_type, ' ')) NOT IN ('coins', 'gift', 'super_gift') THEN 'bad_type'
            WHEN provider_id NOT IN (SELECT id FROM providers) THEN 'unknown_provider'
            WHEN sender_user_id NOT IN (SELECT id FROM users) THEN 'unknown_sender'
            ELSE 'accepted' END AS verdict
FROM tips
