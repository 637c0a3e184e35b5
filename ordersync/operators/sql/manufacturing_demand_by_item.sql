-- Units of each mattress and base per due week (Monday).
SELECT i.code AS item_code, CAST(date_trunc('week', h.due_date) AS DATE) AS due_week,
       count(*) AS jobs, sum(CAST(trunc(l.qty) AS BIGINT)) AS units
FROM doc_lines l
JOIN doc_headers h ON h.id = l.document_id AND h.type = 'ORDER'
JOIN master_items i ON i.id = l.item_id AND i.category IN ('MATT', 'BASE')
GROUP BY 1, 2
