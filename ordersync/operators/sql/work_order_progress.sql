-- Output quantity and input-line counts per stored work order.
SELECT h.id, h.number, h.status,
       (SELECT l.qty FROM doc_lines l WHERE l.document_id = h.id AND l.line_number = '0'
          AND l.type = 'OUTPUT' ORDER BY l.id LIMIT 1) AS output_qty,
       (SELECT count(*) FROM doc_lines l WHERE l.document_id = h.id AND l.type = 'INPUT') AS input_lines,
       (SELECT count(*) FROM doc_lines l WHERE l.document_id = h.id AND l.type = 'INPUT'
          AND l.action_qty IS NOT NULL AND l.action_qty <> 0) AS actioned_inputs,
       (SELECT count(*) FROM doc_lines l WHERE l.document_id = h.id AND l.type = 'INPUT'
          AND l.uom IS NULL) AS missing_uom
FROM doc_headers h WHERE h.type = 'WORKORDER'
