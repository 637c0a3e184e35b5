-- Fields where the stored item master differs from the ERP's latest item reply.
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
applied AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upper(rtrim(stock_code))
                                                ORDER BY received_at DESC, key_norm DESC) AS k
                   FROM items_parsed WHERE status = 200 AND json_type(si) = 'OBJECT' AND stock_code IS NOT NULL)
    WHERE k = 1),
pairs AS (SELECT m.id, f.field, f.stored, f.erp
          FROM master_items m JOIN applied a ON upper(rtrim(m.code)) = upper(rtrim(a.stock_code)),
          LATERAL (VALUES ('code', m.code, a.stock_code), ('description', m.description, a.stock_description),
                          ('uom', m.uom, a.measure), ('category', m.category, a.stock_category),
                          ('type', m.type, a.product_group),
                          ('is_active', CAST(m.is_active AS VARCHAR), CAST(a.active AS VARCHAR))) f(field, stored, erp))
SELECT id, field, stored, erp FROM pairs WHERE stored IS DISTINCT FROM erp
