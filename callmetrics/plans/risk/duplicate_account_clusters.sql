WITH RECURSIVE contacts AS (
    SELECT id, unnest(['email', 'phone']) AS kind,
           unnest([lower(rtrim(email, ' ')), rtrim(phone, ' ')]) AS contact
    FROM users
), links AS (
    SELECT a.id AS src, b.id AS dst
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE contact != '' AND a.id != b.id
), reach AS (
    SELECT src, dst FROM links
    UNION
    SELECT reach.src, links.dst FROM reach JOIN links ON links.src = reach.dst
)
SELECT src AS user_id, min(dst) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
