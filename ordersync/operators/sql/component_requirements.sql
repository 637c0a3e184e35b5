-- Accepted jobs' recipes scaled to the job quantity.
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
             WHERE upper(rtrim(p.job_no)) = p.key_norm),
recipes AS (
    SELECT key_norm AS finished_code, r FROM (
        SELECT key_norm, CASE WHEN json_valid(body) THEN json_extract(CAST(body AS JSON), '$.stock_recipe') END AS r
        FROM latest WHERE resource = 'recipe' AND status = 200) WHERE json_type(r) = 'OBJECT'),
recipe_lines AS (
    SELECT finished_code, CAST(p.position AS INTEGER) AS position,
           left(json_extract_string(r, '$.recipe_lines[' || p.position || '].stock_code'), 50) AS stock_code,
           CASE WHEN json_type(r, '$.recipe_lines[' || p.position || '].quantity_required') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract_string(r, '$.recipe_lines[' || p.position || '].quantity_required') AS DECIMAL(19,3)) END AS quantity_required,
           CASE WHEN json_type(r, '$.recipe_yield') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract_string(r, '$.recipe_yield') AS DECIMAL(19,3)) END AS recipe_yield
    FROM recipes, LATERAL (SELECT unnest(range(CASE WHEN json_type(r, '$.recipe_lines') = 'ARRAY'
                                               THEN CAST(json_array_length(r, '$.recipe_lines') AS BIGINT) ELSE 0 END)) AS position) p),
requirements AS (
    SELECT a.key_norm AS job_no, l.position, upper(rtrim(l.stock_code)) AS component_code,
           -- (required / yield) * quantity in exact integers: q, y in thousandths, f in 1e-5 units
           CAST(sign(l.quantity_required) * sign(l.recipe_yield) * sign(a.quantity) *
                ((((20 * CAST(abs(l.quantity_required) * 1000 AS HUGEINT) * CAST(abs(a.quantity) * 100000 AS HUGEINT)
                    + CAST(abs(l.recipe_yield) * 1000 AS HUGEINT))
                   // (2 * CAST(abs(l.recipe_yield) * 1000 AS HUGEINT))) + 5) // 10) AS DECIMAL(19,0))
               * CAST(0.00001 AS DECIMAL(19,5)) AS required,
           a.warehouse_code
    FROM accepted a JOIN recipe_lines l ON l.finished_code = upper(rtrim(a.stock_code))
    WHERE l.recipe_yield IS NOT NULL AND l.recipe_yield <> 0 AND a.quantity IS NOT NULL)
SELECT job_no, position, component_code, CAST(required AS DECIMAL(19,5)) AS required, warehouse_code FROM requirements
