-- Items on more than one line of a document.
SELECT document_id, item_id, count(*) AS lines FROM doc_lines
WHERE item_id IS NOT NULL GROUP BY document_id, item_id HAVING count(*) > 1
