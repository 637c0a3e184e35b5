-- How each order's lines changed between successive successful replies.
WITH d AS (SELECT DISTINCT resource, key, status, status_text, body, received_at FROM responses
           WHERE resource = 'order' AND status = 200 AND key IS NOT NULL),
v AS (SELECT upper(rtrim(key)) AS number, received_at, body, key, status_text,
             CASE WHEN json_valid(body) THEN json_extract(CAST(body AS JSON), '$.order') END AS o FROM d),
versions AS (
    SELECT number, o, CAST(row_number() OVER (PARTITION BY number
               ORDER BY received_at, body, key, status_text NULLS FIRST) AS INTEGER) AS version
    FROM v WHERE json_type(o) = 'OBJECT'),
elems AS (
    SELECT number, version, p.position, json_extract(o, '$.order_lines[' || p.position || ']') AS e
    FROM versions, LATERAL (SELECT unnest(range(CASE WHEN json_type(o, '$.order_lines') = 'ARRAY'
                             THEN CAST(json_array_length(o, '$.order_lines') AS BIGINT) ELSE 0 END)) AS position) p),
lines AS (
    SELECT number, version, position,
           CASE WHEN json_type(e, '$.line_no') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract_string(e, '$.line_no') AS INTEGER)
                WHEN json_type(e, '$.line_no') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(e, '$.line_no'), '^\s*[+-]?[0-9]+\s*$')
                    THEN try_cast(trim(json_extract_string(e, '$.line_no')) AS INTEGER) END AS line_no,
           upper(rtrim(left(json_extract_string(e, '$.stock_code'), 50))) AS code,
           CASE WHEN json_type(e, '$.ordered') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract_string(e, '$.ordered') AS DECIMAL(19,5)) END AS ordered
    FROM elems),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY number, version, line_no ORDER BY position) AS k
                          FROM lines WHERE line_no IS NOT NULL) WHERE k = 1),
pairs AS (
    SELECT coalesce(c.number, p.number) AS number, coalesce(c.version, p.version + 1) AS version,
           coalesce(c.line_no, p.line_no) AS line_no,
           c.line_no IS NOT NULL AS in_new, p.line_no IS NOT NULL AS in_old,
           p.ordered AS old_qty, c.ordered AS new_qty, p.code AS old_code, c.code AS new_code
    FROM (SELECT * FROM firsts WHERE version > 1) c
    FULL OUTER JOIN firsts p ON p.number = c.number AND p.version + 1 = c.version AND p.line_no = c.line_no),
later AS (SELECT number, version FROM versions WHERE version > 1)
SELECT number, version, line_no, kind, old_qty, new_qty FROM (
    SELECT p.*, 'added' AS kind FROM pairs p WHERE NOT in_old
    UNION ALL SELECT p.*, 'removed' FROM pairs p WHERE NOT in_new
    UNION ALL SELECT p.*, 'qty_changed' FROM pairs p WHERE in_new AND in_old AND new_qty IS DISTINCT FROM old_qty
    UNION ALL SELECT p.*, 'item_changed' FROM pairs p WHERE in_new AND in_old AND new_code IS DISTINCT FROM old_code) x
WHERE (number, version) IN (SELECT number, version FROM later)
