-- Stored lines that point at no header, no item id, or an unknown item.
SELECT l.id, l.document_id, 'no_header' AS problem FROM doc_lines l
WHERE NOT EXISTS (SELECT 1 FROM doc_headers h WHERE h.id = l.document_id)
UNION ALL
SELECT l.id, l.document_id, 'no_item_id' FROM doc_lines l WHERE l.item_id IS NULL
UNION ALL
SELECT l.id, l.document_id, 'unknown_item' FROM doc_lines l
WHERE l.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM master_items i WHERE i.id = l.item_id)
