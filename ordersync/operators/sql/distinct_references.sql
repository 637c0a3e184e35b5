-- Normalised order numbers listed by the reports, with the number of polls listing them.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key
        ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST,
                 status_text DESC NULLS LAST) AS rn
    FROM responses WHERE resource = 'report' AND key IS NOT NULL),
ok AS (SELECT key, body FROM ranked
       WHERE rn = 1 AND status = 200 AND json_valid(body)
         AND json_type(CAST(body AS JSON)) = 'OBJECT'),
env AS (SELECT key, body, json_keys(CAST(body AS JSON)) AS ks FROM ok),
arr AS (SELECT key, json_extract(CAST(body AS JSON), '$."' || ks[1] || '"') AS a
        FROM env WHERE len(ks) = 1),
el AS (SELECT key, json_extract(a, '$[' || p.position || ']') AS e
       FROM arr, LATERAL (SELECT unnest(range(CAST(json_array_length(a) AS BIGINT))) AS position) p
       WHERE json_type(a) = 'ARRAY'),
refs AS (SELECT key, upper(rtrim(left(json_extract_string(e, '$.reference'), 50))) AS number
         FROM el WHERE json_type(e) = 'OBJECT')
SELECT number, count(DISTINCT key) AS polls FROM refs
WHERE number IS NOT NULL AND length(number) <= 15 GROUP BY number
