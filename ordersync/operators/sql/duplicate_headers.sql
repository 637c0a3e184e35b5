-- Normalised document numbers held by more than one header row.
SELECT upper(rtrim(number)) AS number, count(*) AS headers, list(id ORDER BY id) AS ids
FROM doc_headers GROUP BY upper(rtrim(number)) HAVING count(*) > 1
