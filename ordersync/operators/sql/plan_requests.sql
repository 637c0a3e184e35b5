-- The next fetches: new orders, their items, accepted jobs and their recipes.
WITH fresh AS (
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
refs AS (SELECT DISTINCT upper(rtrim(left(json_extract_string(e, '$.reference'), 50))) AS number
         FROM el WHERE json_type(e) = 'OBJECT')
SELECT number FROM refs WHERE number IS NOT NULL AND length(number) <= 15
  AND number NOT IN (SELECT upper(rtrim(number)) FROM doc_headers)),
order_lines AS (
WITH r AS (
    SELECT *, upper(rtrim(key)) AS key_norm FROM responses
    WHERE resource = 'order' AND key IS NOT NULL),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY key_norm
            ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST,
                     status_text DESC NULLS LAST, key DESC) AS rn
        FROM r) WHERE rn = 1 AND status = 200),
parsed AS (
    SELECT key_norm AS number, key,
           CASE WHEN json_valid(body) THEN json_extract(CAST(body AS JSON), '$.order') END AS o,
           json_valid(body) AS is_json
    FROM latest),
orders AS (SELECT * FROM parsed WHERE json_type(o) = 'OBJECT'),
elems AS (
    SELECT number, p.position, json_extract(o, '$.order_lines[' || p.position || ']') AS e
    FROM orders, LATERAL (SELECT unnest(range(CASE WHEN json_type(o, '$.order_lines') = 'ARRAY'
                                               THEN CAST(json_array_length(o, '$.order_lines') AS BIGINT)
                                               ELSE 0 END)) AS position) p),
lines AS (
    SELECT number, CAST(position AS INTEGER) AS position,
           CASE WHEN json_type(e, '$.line_no') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract_string(e, '$.line_no') AS INTEGER)
                WHEN json_type(e, '$.line_no') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(e, '$.line_no'), '^\s*[+-]?[0-9]+\s*$')
                    THEN try_cast(trim(json_extract_string(e, '$.line_no')) AS INTEGER) END AS line_no,
           left(json_extract_string(e, '$.warehouse'), 10) AS warehouse,
           left(json_extract_string(e, '$.measure'), 10) AS measure,
           left(json_extract_string(e, '$.stock_code'), 50) AS stock_code,
           left(json_extract_string(e, '$.description'), 150) AS description,
           CASE WHEN json_type(e, '$.ordered') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(json_extract_string(e, '$.ordered') AS DECIMAL(19,5)) END AS ordered,
           (json_type(e, '$.line_no') IS NOT NULL AND json_type(e, '$.line_no') <> 'NULL'
               AND NOT ((json_type(e, '$.line_no') IN ('BIGINT', 'UBIGINT')
                         AND try_cast(json_extract_string(e, '$.line_no') AS INTEGER) IS NOT NULL)
                     OR (json_type(e, '$.line_no') = 'VARCHAR'
                         AND regexp_matches(json_extract_string(e, '$.line_no'), '^\s*[+-]?[0-9]+\s*$')
                         AND try_cast(trim(json_extract_string(e, '$.line_no')) AS INTEGER) IS NOT NULL)))
           OR (json_type(e, '$.ordered') IS NOT NULL AND json_type(e, '$.ordered') <> 'NULL'
               AND json_type(e, '$.ordered') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS bad_type,
           coalesce(length(rtrim(left(json_extract_string(e, '$.warehouse'), 10))) > 4, false)
           OR coalesce(length(rtrim(left(json_extract_string(e, '$.measure'), 10))) > 5, false)
           OR coalesce(length(rtrim(left(json_extract_string(e, '$.stock_code'), 50))) > 25, false)
           OR coalesce(length(rtrim(left(json_extract_string(e, '$.description'), 150))) > 60, false)
           OR (json_type(e, '$.ordered') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(abs(try_cast(json_extract_string(e, '$.ordered') AS DECIMAL(38,5))) >= 10000000000000, true))
               AS overflow
    FROM elems),
line_flags AS (SELECT number, bool_or(bad_type) AS bad_type, bool_or(overflow) AS overflow
               FROM lines GROUP BY number),
verdict AS (
    SELECT p.number, p.key,
           CASE WHEN NOT coalesce(p.is_json, false) THEN 'not_json'
                WHEN coalesce(json_type(p.o), '') <> 'OBJECT' THEN 'no_order'
                WHEN coalesce(f.bad_type, false) THEN 'bad_type'
                WHEN coalesce(length(rtrim(left(json_extract_string(p.o, '$.customer_account_code'), 50))) > 30, false)
                  OR coalesce(length(rtrim(left(json_extract_string(p.o, '$.customer_name'), 150))) > 100, false)
                  OR coalesce(length(rtrim(left(json_extract_string(p.o, '$.warehouse_code'), 10))) > 4, false)
                  OR length(rtrim(p.key)) > 15
                  OR coalesce(f.overflow, false) THEN 'overflow' END AS reason
    FROM parsed p LEFT JOIN line_flags f ON f.number = p.number)
SELECT number, stock_code FROM lines),
ack AS (
WITH latest AS (
    SELECT * FROM (
        SELECT *, upper(rtrim(key)) AS key_norm,
               row_number() OVER (PARTITION BY resource, upper(rtrim(key))
                   ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST,
                            status_text DESC NULLS LAST, key DESC) AS rn
        FROM responses WHERE key IS NOT NULL AND resource IS NOT NULL) WHERE rn = 1),
jobs AS (
    SELECT key_norm, j FROM (
        SELECT key_norm, CASE WHEN json_valid(body) THEN json_extract(CAST(body AS JSON), '$.job') END AS j
        FROM latest WHERE resource = 'job' AND status = 200) WHERE json_type(j) = 'OBJECT'),
parsed_jobs AS (
    SELECT key_norm,
           left(json_extract_string(j, '$.job_no'), 50) AS job_no,
           left(json_extract_string(j, '$.job_description'), 500) AS job_description,
           CASE WHEN json_type(j, '$.date_created') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(j, '$.date_created'),
                         '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$')
                THEN try_cast(replace(json_extract_string(j, '$.date_created'), 'T', ' ') AS TIMESTAMP) END AS date_created,
           CASE WHEN json_type(j, '$.date_last_modified') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(j, '$.date_last_modified'),
                         '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$')
                THEN try_cast(replace(json_extract_string(j, '$.date_last_modified'), 'T', ' ') AS TIMESTAMP) END AS date_last_modified,
           CASE WHEN json_type(j, '$.active') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.active') AS BOOLEAN) END AS active,
           left(json_extract_string(j, '$.warehouse_code'), 10) AS warehouse_code,
           left(json_extract_string(j, '$.stock_code'), 50) AS stock_code,
           CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract_string(j, '$.quantity') AS DECIMAL(19,5)) END AS quantity,
           left(json_extract_string(j, '$.delivery_details'), 50) AS delivery_details
    FROM jobs),
acked AS (SELECT key_norm FROM latest WHERE resource = 'job_ack' AND status = 200),
accepted AS (SELECT p.* FROM parsed_jobs p JOIN acked USING (key_norm)
             WHERE upper(rtrim(p.job_no)) = p.key_norm)
SELECT a.key_norm, p.stock_code FROM acked a LEFT JOIN parsed_jobs p ON p.key_norm = a.key_norm)
SELECT DISTINCT resource, key FROM (
    SELECT 'order' AS resource, number AS key FROM fresh
    UNION ALL SELECT 'item', upper(rtrim(stock_code)) FROM order_lines
        WHERE number IN (SELECT number FROM fresh) AND stock_code IS NOT NULL
    UNION ALL SELECT 'job', key_norm FROM ack
    UNION ALL SELECT 'recipe', upper(rtrim(stock_code)) FROM ack WHERE stock_code IS NOT NULL)
