WITH legs AS (
    SELECT provider_id, count(DISTINCT audio_call_id) AS calls, sum(duration_seconds) AS seconds,
           sum(price_tokens::BIGINT * duration_seconds // 60)::BIGINT AS gross
    FROM (SELECT DISTINCT * FROM audio_call_providers)
    GROUP BY ALL
), tipped AS (
    SELECT provider_id, sum(tip_amount_tokens) AS tokens
    FROM (SELECT DISTINCT * FROM tips)
    GROUP BY ALL
)
SELECT p.id AS provider_id, u.name AS provider_name, p.service_type, p.rating,
       coalesce(calls, 0) AS total_calls,
       coalesce(seconds // 60, 0)::BIGINT AS total_call_minutes,
       coalesce(gross * (100 - platform_fee_percentage) * 0.01, 0)::DECIMAL(38, 4)
           AS total_call_earnings,
       coalesce(tokens, 0)::BIGINT AS total_tips_received,
       (total_call_earnings + total_tips_received)::DECIMAL(38, 4) AS grand_total_earnings
FROM providers p
JOIN users u ON u.id = p.user_id
LEFT JOIN legs ON legs.provider_id = p.id
LEFT JOIN tipped ON tipped.provider_id = p.id
ORDER BY grand_total_earnings DESC, p.id
