WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS whole, sha256('1:' || doc_id) AS dice,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens, len(tokens) AS n,
           ('0x' || dice[1:8])::BIGINT % (n + 1) AS one,
           ('0x' || dice[9:16])::BIGINT % (n + 1) AS two
    FROM documents
), parts AS (
    SELECT doc_id, whole, n,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>')
                  OR ('0x' || dice[17:24])::BIGINT % 100 >= 90 THEN 'plain'
                WHEN ('0x' || dice[25:32])::BIGINT % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form,
           coalesce(array_to_string(tokens[1:least(one, two)], ''), '') AS prefix,
           coalesce(array_to_string(tokens[least(one, two) + 1:greatest(one, two)], ''), '')
               AS middle,
           coalesce(array_to_string(tokens[greatest(one, two) + 1:n], ''), '') AS suffix
    FROM cut
)
SELECT doc_id, n, form,
       IF(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       IF(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
