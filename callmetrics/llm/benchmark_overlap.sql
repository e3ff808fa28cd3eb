WITH split AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''),
                                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[start:start + 9], ' ')
                   FOR start IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM split
    WHERE is_item AND len(words) > 0
),
phrases AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[first:first + size - 1], ' ')
                   FOR first IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list(DISTINCT item_id::varchar) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
