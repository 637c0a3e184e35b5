-- Frozen lines whose ERP quantity, item or warehouse changed.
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
, synced AS (SELECT number FROM verdict WHERE reason IS NULL),
staged AS (SELECT l.*, upper(rtrim(l.stock_code)) AS code FROM lines l JOIN synced USING (number)),
known AS (SELECT DISTINCT upper(rtrim(code)) AS code FROM master_items
          UNION
          SELECT DISTINCT upper(rtrim(left(json_extract_string(si, '$.stock_code'), 50))) FROM (
              SELECT CASE WHEN json_valid(body) THEN json_extract(CAST(body AS JSON), '$.stockitem') END AS si
              FROM (SELECT *, row_number() OVER (PARTITION BY upper(rtrim(key))
                        ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST,
                                 status_text DESC NULLS LAST, key DESC) AS rn
                    FROM responses WHERE resource = 'item' AND key IS NOT NULL)
              WHERE rn = 1 AND status = 200)
          WHERE json_type(si) = 'OBJECT' AND json_extract_string(si, '$.stock_code') IS NOT NULL),
docs AS (SELECT upper(rtrim(number)) AS number, min(id) AS document_id FROM doc_headers GROUP BY 1),
stored AS (
    SELECT s.number, d.document_id, l.id AS line_id, l.action_qty, l.line_number AS s_line_number,
           l.qty AS s_qty, l.item_id AS s_item_id, l.from_location AS s_from_location,
           CASE WHEN regexp_matches(l.line_number, '^\s*[0-9]+\s*$')
                THEN try_cast(trim(l.line_number) AS INTEGER) END AS line_no
    FROM synced s JOIN docs d USING (number) JOIN doc_lines l ON l.document_id = d.document_id),
first_pos AS (SELECT number, line_no, min(position) AS position FROM staged
              WHERE line_no IS NOT NULL GROUP BY number, line_no),
order_flags AS (
    SELECT s.number,
           EXISTS (SELECT 1 FROM staged g WHERE g.number = s.number AND g.line_no IS NULL) AS staged_null,
           EXISTS (SELECT 1 FROM stored t WHERE t.number = s.number AND t.line_no IS NULL) AS stored_null,
           EXISTS (SELECT 1 FROM stored t WHERE t.number = s.number) AS has_stored,
           EXISTS (SELECT 1 FROM staged g WHERE g.number = s.number) AS has_staged
    FROM synced s),
stored_rows AS (
    SELECT t.number, t.document_id, t.line_id, f.position,
           t.line_no, t.s_line_number, t.s_qty, t.action_qty AS s_action_qty, t.s_item_id, t.s_from_location,
           g.code, g.warehouse, g.measure, g.description, g.ordered,
           CASE WHEN f.position IS NOT NULL AND NOT (t.action_qty = 0 OR t.action_qty IS NULL) THEN 'frozen'
                WHEN f.position IS NOT NULL AND k.code IS NULL THEN 'unresolved'
                WHEN f.position IS NOT NULL THEN 'update'
                WHEN t.action_qty = 0 AND (o.staged_null OR (t.line_no IS NULL AND o.has_staged)) THEN 'blocked'
                WHEN t.action_qty = 0 THEN 'delete'
                WHEN t.action_qty IS NULL THEN 'keep_null'
                ELSE 'keep_actioned' END AS action
    FROM stored t
    JOIN order_flags o USING (number)
    LEFT JOIN first_pos f ON f.number = t.number AND f.line_no = t.line_no
    LEFT JOIN staged g ON g.number = f.number AND g.position = f.position
    LEFT JOIN known k ON k.code = g.code),
staged_rows AS (
    SELECT g.number, CAST(NULL AS BIGINT) AS document_id, CAST(NULL AS BIGINT) AS line_id, g.position, g.line_no,
           CAST(NULL AS VARCHAR) AS s_line_number, CAST(NULL AS DECIMAL(19,5)) AS s_qty,
           CAST(NULL AS DECIMAL(19,5)) AS s_action_qty, CAST(NULL AS BIGINT) AS s_item_id,
           CAST(NULL AS VARCHAR) AS s_from_location,
           g.code, g.warehouse, g.measure, g.description, g.ordered,
           CASE WHEN EXISTS (SELECT 1 FROM stored t WHERE t.number = g.number AND t.line_no = g.line_no)
                THEN 'superseded'
                WHEN k.code IS NULL THEN 'unresolved'
                WHEN o.stored_null THEN 'blocked'
                WHEN g.line_no IS NULL AND o.has_stored THEN 'blocked'
                ELSE 'insert' END AS action
    FROM staged g
    JOIN order_flags o USING (number)
    LEFT JOIN known k ON k.code = g.code
    WHERE NOT EXISTS (SELECT 1 FROM stored t JOIN first_pos f ON f.number = t.number AND f.line_no = t.line_no
                      WHERE t.number = g.number AND f.position = g.position)),
plan AS (SELECT * FROM stored_rows UNION ALL BY NAME SELECT * FROM staged_rows)
SELECT id, number, stored_qty, erp_qty, action_qty, below_actioned, item_changed, location_changed FROM (
    SELECT p.line_id AS id, p.number, p.s_qty AS stored_qty, p.ordered AS erp_qty, p.s_action_qty AS action_qty,
           p.ordered < p.s_action_qty AS below_actioned,
           p.code IS DISTINCT FROM upper(rtrim(i.code)) AS item_changed,
           (CASE WHEN p.warehouse = 'CPTM' THEN 'CPTB' ELSE p.warehouse END) IS DISTINCT FROM p.s_from_location AS location_changed,
           p.ordered IS DISTINCT FROM p.s_qty AS qty_changed
    FROM plan p LEFT JOIN master_items i ON i.id = p.s_item_id WHERE p.action = 'frozen')
WHERE qty_changed OR item_changed OR location_changed
