-- Every job the stored orders need, through acknowledgement, reply and work order.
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
jobs AS (SELECT DISTINCT upper(rtrim(concat(h.number, '_', coalesce(l.line_number, '')))) AS job_no
         FROM doc_lines l JOIN doc_headers h ON h.id = l.document_id AND h.type = 'ORDER'
         JOIN master_items i ON i.id = l.item_id AND i.category IN ('MATT', 'BASE'))
SELECT j.job_no,
       (SELECT status FROM latest a WHERE a.resource = 'job_ack' AND a.key_norm = j.job_no) AS ack_status,
       (SELECT status FROM latest a WHERE a.resource = 'job' AND a.key_norm = j.job_no) AS job_status,
       EXISTS (SELECT 1 FROM doc_headers h WHERE h.type = 'WORKORDER' AND upper(rtrim(h.number)) = j.job_no) AS work_order_stored
FROM jobs j
