-- Rows of each state table, as published.
SELECT 'master_items' AS table_name, count(*) AS row_count FROM master_items
UNION ALL SELECT 'doc_headers', count(*) FROM doc_headers
UNION ALL SELECT 'doc_lines', count(*) FROM doc_lines
