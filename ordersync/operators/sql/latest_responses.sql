-- Newest reply per resource and normalised key, with the count of distinct landed rows.
WITH d AS (
    SELECT DISTINCT resource, key, status, status_text, body, received_at
    FROM responses WHERE resource IS NOT NULL AND key IS NOT NULL),
r AS (SELECT *, upper(rtrim(key)) AS key_norm FROM d),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY resource, key_norm
               ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST,
                        status_text DESC NULLS LAST, key DESC) AS rn,
           count(*) OVER (PARTITION BY resource, key_norm) AS replies
    FROM r)
SELECT resource, key_norm, key, status, status_text, body, received_at, replies
FROM ranked WHERE rn = 1
