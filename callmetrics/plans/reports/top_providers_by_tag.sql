WITH legs AS (SELECT DISTINCT * FROM audio_call_providers),
sent AS (SELECT DISTINCT * FROM tips),
earned AS (
    SELECT p.id AS provider_id,
           (coalesce((SELECT sum(price_tokens::BIGINT * duration_seconds // 60)::BIGINT
                      FROM legs WHERE legs.provider_id = p.id)
                     * (100 - platform_fee_percentage) * 0.01, 0)
            + (SELECT coalesce(sum(tip_amount_tokens), 0)::BIGINT
               FROM sent WHERE sent.provider_id = p.id))::DECIMAL(38, 4) AS earnings
    FROM providers p
)
SELECT tag_id,
       row_number() OVER (PARTITION BY tag_id ORDER BY earnings DESC, provider_id)::INT AS place,
       c.name AS tag_name, provider_id, earnings
FROM (SELECT DISTINCT provider_id, tag_id FROM tag_assignments WHERE tag_kind = 'provider') a
JOIN tag_catalog c ON c.id = a.tag_id AND c.tag_kind = 'provider'
JOIN earned USING (provider_id)
QUALIFY place <= 10
