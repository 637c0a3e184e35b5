-- Typed stock-item rows of the latest successful item replies.
WITH ranked AS (
    SELECT *, upper(rtrim(key)) AS key_norm,
           row_number() OVER (PARTITION BY upper(rtrim(key))
               ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST,
                        status_text DESC NULLS LAST, key DESC) AS rn
    FROM responses WHERE resource = 'item' AND key IS NOT NULL),
ok AS (SELECT key_norm, CASE WHEN json_valid(body) THEN json_extract(CAST(body AS JSON), '$.stockitem') END AS si
       FROM ranked WHERE rn = 1 AND status = 200)
SELECT key_norm,
       left(json_extract_string(si, '$.stock_code'), 50) AS stock_code,
       left(json_extract_string(si, '$.stock_description'), 150) AS stock_description,
       left(json_extract_string(si, '$.measure'), 20) AS measure,
       coalesce(json_type(si, '$.active') IN ('VARCHAR', 'BOOLEAN')
                AND upper(json_extract_string(si, '$.active')) = 'TRUE', false) AS active,
       left(json_extract_string(si, '$.stock_category'), 20) AS stock_category,
       left(json_extract_string(si, '$.product_group'), 30) AS product_group,
       left(json_extract_string(si, '$.id'), 50) AS erp_id
FROM ok WHERE json_type(si) = 'OBJECT'
