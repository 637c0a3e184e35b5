-- Orders, open orders, lines and ordered quantity per customer account.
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
, hdr AS (
    SELECT number, left(json_extract_string(o, '$.customer_account_code'), 50) AS customer_account_code,
           CASE WHEN upper(rtrim(json_extract_string(o, '$.status'))) IN ('CANCELLED', 'COMPLETE')
                THEN upper(rtrim(json_extract_string(o, '$.status'))) ELSE 'RELEASED' END AS status
    FROM orders),
per AS (SELECT number, count(*) AS n, sum(ordered) AS q FROM lines GROUP BY number)
SELECT h.customer_account_code, count(*) AS orders, count(*) FILTER (WHERE h.status = 'RELEASED') AS open_orders,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(p.q), 0) AS DECIMAL(38,5)) AS ordered_total
FROM hdr h LEFT JOIN per p USING (number) GROUP BY h.customer_account_code
