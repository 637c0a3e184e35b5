-- Highest numeric line number and line count per document.
SELECT document_id,
       max(CASE WHEN regexp_matches(line_number, '^\s*[0-9]+\s*$')
                THEN try_cast(trim(line_number) AS INTEGER) END) AS max_line,
       count(*) AS lines
FROM doc_lines GROUP BY document_id
