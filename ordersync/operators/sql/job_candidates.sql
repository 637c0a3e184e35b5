-- Stored sales-order lines whose item is a mattress or a base.
SELECT l.id AS line_id, concat(h.number, '_', coalesce(l.line_number, '')) AS job_no,
       i.code AS item_code, CAST(trunc(l.qty) AS INTEGER) AS quantity,
       l.from_location, h.due_date
FROM doc_lines l
JOIN doc_headers h ON h.id = l.document_id AND h.type = 'ORDER'
JOIN master_items i ON i.id = l.item_id AND i.category IN ('MATT', 'BASE')
