WITH amounts AS (
    SELECT provider_id, 'roster' AS book, tip_amount AS tokens
    FROM (SELECT DISTINCT * FROM room_providers)
    UNION ALL
    SELECT provider_id, 'ledger', tip_amount_tokens FROM (SELECT DISTINCT * FROM tips)
)
SELECT provider_id,
       coalesce(sum(tokens) FILTER (book = 'roster'), 0)::BIGINT AS roster_tokens,
       coalesce(sum(tokens) FILTER (book = 'ledger'), 0)::BIGINT AS ledger_tokens,
       roster_tokens - ledger_tokens AS gap,
       IF(count(DISTINCT book) = 2, 'both', min(book)) AS found_in
FROM amounts
WHERE provider_id IS NOT NULL
GROUP BY provider_id
HAVING gap != 0
