-- Outstanding quantity of open sales orders per warehouse and due week.
SELECT l.from_location, CAST(date_trunc('week', h.due_date) AS DATE) AS due_week,
       count(*) AS lines, CAST(sum(l.qty - coalesce(l.action_qty, 0)) AS DECIMAL(38,5)) AS outstanding_qty
FROM doc_lines l JOIN doc_headers h ON h.id = l.document_id
WHERE h.type = 'ORDER' AND h.status = 'RELEASED' AND l.qty IS NOT NULL
  AND l.qty - coalesce(l.action_qty, 0) > 0
GROUP BY 1, 2
