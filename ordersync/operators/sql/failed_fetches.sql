-- Keys whose latest reply failed, with the number of distinct attempts.
WITH d AS (
    SELECT DISTINCT resource, key, status, status_text, body, received_at
    FROM responses WHERE resource IS NOT NULL AND key IS NOT NULL),
r AS (SELECT *, upper(rtrim(key)) AS key_norm FROM d),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY resource, key_norm
               ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY resource, key_norm) AS attempts
    FROM r)
SELECT resource, key_norm, status, received_at, attempts
FROM ranked WHERE rn = 1 AND (status IS NULL OR status <> 200)
