-- Closed sales orders and their work orders, if all headers of the order are closed, with their lines.
WITH named AS (
  SELECT id, number, type, coalesce(status IN ('CANCELLED', 'COMPLETE'), false) AS closed,
         CASE WHEN type = 'ORDER' THEN upper(rtrim(number))
              WHEN type = 'WORKORDER' AND contains(number, '_') THEN regexp_replace(upper(rtrim(number)), '_[^_]*$', '') END AS ord
  FROM doc_headers)
SELECT id, number, type, (SELECT count(*) FROM doc_lines l WHERE l.document_id = n.id) AS lines
FROM named n
WHERE ord IN (SELECT ord FROM named WHERE type = 'ORDER') AND ord NOT IN (SELECT ord FROM named WHERE NOT closed AND ord IS NOT NULL)
