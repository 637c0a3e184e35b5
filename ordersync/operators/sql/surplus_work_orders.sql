-- Released work orders that no sales order needs any more, with the first reason that applies.
WITH jobs AS (
  SELECT id, number, regexp_extract(upper(rtrim(number)), '^(.*)_([^_]*)$', 1) AS ord,
         regexp_extract(upper(rtrim(number)), '^(.*)_([^_]*)$', 2) AS rest, contains(number, '_') AS named
  FROM doc_headers WHERE type = 'WORKORDER' AND status = 'RELEASED'),
numbered AS (
  SELECT id, document_id, item_id, qty, CASE WHEN regexp_full_match(line_number, '\s*[0-9]+\s*') THEN TRY_CAST(trim(line_number) AS INT) END AS n
  FROM doc_lines),
facts AS (
  SELECT j.id, j.number, o.id AS order_id, o.status, l.id AS line_id, l.item_id, trunc(l.qty) AS wanted, p.item_id AS made_item, p.qty AS made,
         EXISTS (SELECT 1 FROM doc_lines i WHERE i.document_id = j.id AND i.type = 'INPUT' AND i.action_qty > 0) AS started
  FROM jobs j
  LEFT JOIN doc_headers o ON j.named AND o.id = (
    SELECT min(h.id) FROM doc_headers h WHERE h.type = 'ORDER' AND upper(rtrim(h.number)) = j.ord)
  LEFT JOIN numbered l ON l.id = (
    SELECT min(x.id) FROM numbered x WHERE x.document_id = o.id AND x.n = TRY_CAST(j.rest AS INT))
  LEFT JOIN doc_lines p ON p.id = (
    SELECT min(y.id) FROM doc_lines y WHERE y.document_id = j.id AND y.line_number = '0' AND y.type = 'OUTPUT')),
reasons AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'no_order' WHEN status IN ('CANCELLED', 'COMPLETE') THEN 'order_closed'
                 WHEN line_id IS NULL THEN 'no_line' WHEN made_item <> item_id THEN 'other_item'
                 WHEN made > wanted THEN 'too_many' END AS reason
  FROM facts)
SELECT id, number, reason, CAST(CASE WHEN reason = 'too_many' THEN made - wanted ELSE made END AS DECIMAL(19, 5)) AS surplus_qty, started
FROM reasons WHERE reason IS NOT NULL
