-- Joins legs and tips first and sums afterwards, which is what double-counts both.
WITH joined AS (
    SELECT p.id AS provider_id, u.name AS provider_name, p.service_type, p.rating,
           l.audio_call_id, l.duration_seconds, t.tip_amount_tokens,
           (l.price_tokens::BIGINT * l.duration_seconds // 60)
               * (100 - p.platform_fee_percentage) * 0.01 AS net
    FROM providers p
    JOIN users u ON u.id = p.user_id
    LEFT JOIN (SELECT DISTINCT * FROM audio_call_providers) l ON l.provider_id = p.id
    LEFT JOIN (SELECT DISTINCT * FROM tips) t ON t.provider_id = p.id
), summed AS (
    SELECT provider_id, provider_name, service_type, rating,
           count(DISTINCT audio_call_id) AS total_calls,
           (coalesce(sum(duration_seconds), 0) // 60)::BIGINT AS total_call_minutes,
           coalesce(sum(net), 0)::DECIMAL(38, 4) AS total_call_earnings,
           coalesce(sum(tip_amount_tokens), 0)::BIGINT AS total_tips_received
    FROM joined
    GROUP BY ALL
)
SELECT *, (total_call_earnings + total_tips_received)::DECIMAL(38, 4) AS grand_total_earnings
FROM summed
ORDER BY grand_total_earnings DESC, provider_id
