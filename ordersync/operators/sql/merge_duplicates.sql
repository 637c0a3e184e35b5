-- Items and headers stored more than once: the removed id, the one that stays, and the lines that move.
WITH rows AS (
  SELECT 'master_items' AS table_name, id, min(id) OVER (PARTITION BY upper(rtrim(code))) AS kept_id FROM master_items
  UNION ALL
  SELECT 'doc_headers', id, min(id) OVER (PARTITION BY upper(rtrim(number)), upper(rtrim(type))) FROM doc_headers)
SELECT table_name, id, kept_id,
       (SELECT count(*) FROM doc_lines l WHERE CASE WHEN table_name = 'master_items' THEN l.item_id ELSE l.document_id END = r.id) AS lines_moved
FROM rows r WHERE id > kept_id
