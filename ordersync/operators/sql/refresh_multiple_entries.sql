-- The repeated-item flag recomputed per line; NULL-item lines keep theirs.
WITH c AS (SELECT document_id, item_id, count(*) AS n FROM doc_lines
           WHERE item_id IS NOT NULL GROUP BY document_id, item_id),
f AS (SELECT l.id, l.document_id, l.item_id, l.multiple_entries AS stored,
             CASE WHEN l.item_id IS NULL THEN l.multiple_entries ELSE c.n > 1 END AS flag
      FROM doc_lines l LEFT JOIN c ON c.document_id = l.document_id AND c.item_id = l.item_id)
SELECT id, document_id, item_id, flag AS multiple_entries,
       flag IS DISTINCT FROM stored AS changed
FROM f
