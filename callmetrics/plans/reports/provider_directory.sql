WITH tagged AS (
    SELECT provider_id, count(*) AS tag_count,
           string_agg(c.name, ', ' ORDER BY c.sort_order NULLS LAST, c.id) AS tags
    FROM (SELECT DISTINCT provider_id, tag_id FROM tag_assignments WHERE tag_kind = 'provider') a
    JOIN tag_catalog c ON c.id = a.tag_id AND c.tag_kind = 'provider'
    WHERE c.is_active AND c.name IS NOT NULL
    GROUP BY ALL
)
SELECT p.id AS provider_id, u.name AS provider_name, display_name, service_type, price, rating,
       is_available, coalesce(tag_count, 0) AS tag_count, tags
FROM providers p
JOIN users u ON u.id = p.user_id
LEFT JOIN tagged ON tagged.provider_id = p.id
