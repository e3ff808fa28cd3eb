WITH RECURSIVE arrows AS (
    SELECT sender_user_id AS src, p.user_id AS dst, sum(tip_amount_tokens) AS tokens
    FROM (SELECT DISTINCT * FROM tips WHERE tip_amount_tokens BETWEEN 1 AND 9999) t
    JOIN providers p ON p.id = t.provider_id
    GROUP BY ALL
), reach AS (
    SELECT src, dst FROM arrows WHERE src IN (SELECT dst FROM arrows)
    UNION
    SELECT reach.src, arrows.dst FROM reach JOIN arrows ON arrows.src = reach.dst
)
SELECT there.src AS user_id, min(there.dst) AS ring_id, count(*) AS ring_size,
       sum(tokens)::BIGINT AS tokens_sent_inside
FROM reach there
JOIN reach back ON back.src = there.dst AND back.dst = there.src
LEFT JOIN arrows ON arrows.src = there.src AND arrows.dst = there.dst
GROUP BY ALL
