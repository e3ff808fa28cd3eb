SELECT id, coalesce(tip_amount_tokens BETWEEN 1 AND 9999, false)::INT AS is_valid,
       IF(is_valid = 1, tip_amount_tokens, NULL) AS valid_tokens
FROM tips
