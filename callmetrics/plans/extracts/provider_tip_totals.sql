SELECT p.id AS provider_id, count(t.id) AS tips,
       coalesce(sum(tip_amount_tokens), 0)::BIGINT AS tip_tokens
FROM providers p
LEFT JOIN (SELECT DISTINCT * FROM tips) t ON t.provider_id = p.id
GROUP BY p.id
