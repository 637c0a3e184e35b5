-- What the item sync does with each item reply key.
WITH latest AS (
    SELECT * FROM (
        SELECT *, upper(rtrim(key)) AS key_norm,
               row_number() OVER (PARTITION BY resource, upper(rtrim(key))
                   ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST,
                            status_text DESC NULLS LAST, key DESC) AS rn
        FROM responses WHERE key IS NOT NULL AND resource IS NOT NULL) WHERE rn = 1),
items_parsed AS (
    SELECT key_norm, received_at, status, si,
           left(json_extract_string(si, '$.stock_code'), 50) AS stock_code,
           left(json_extract_string(si, '$.stock_description'), 150) AS stock_description,
           left(json_extract_string(si, '$.measure'), 20) AS measure,
           coalesce(json_type(si, '$.active') IN ('VARCHAR', 'BOOLEAN')
                    AND upper(json_extract_string(si, '$.active')) = 'TRUE', false) AS active,
           left(json_extract_string(si, '$.stock_category'), 20) AS stock_category,
           left(json_extract_string(si, '$.product_group'), 30) AS product_group
    FROM (SELECT key_norm, received_at, status,
                 CASE WHEN json_valid(body) THEN json_extract(CAST(body AS JSON), '$.stockitem') END AS si
          FROM latest WHERE resource = 'item')),
verdict AS (
    SELECT key_norm,
           CASE WHEN status IS NULL OR status <> 200 THEN 'failed'
                WHEN coalesce(json_type(si), '') <> 'OBJECT' OR stock_code IS NULL THEN 'invalid' END AS v,
           CASE WHEN status = 200 AND json_type(si) = 'OBJECT' AND stock_code IS NOT NULL
                THEN upper(rtrim(stock_code)) ELSE key_norm END AS probe
    FROM items_parsed),
counted AS (SELECT v.*, (SELECT count(*) FROM master_items m WHERE upper(rtrim(m.code)) = v.probe) AS matched_rows
            FROM verdict v)
SELECT key_norm, coalesce(v, CASE WHEN matched_rows > 0 THEN 'update' ELSE 'insert' END) AS action,
       matched_rows
FROM counted
