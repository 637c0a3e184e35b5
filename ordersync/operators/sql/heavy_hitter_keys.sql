-- Keys holding more than 1% of all reply rows.
WITH n AS (SELECT count(*) AS total FROM responses),
c AS (SELECT resource, upper(rtrim(key)) AS key_norm, count(*) AS estimate FROM responses
      WHERE resource IS NOT NULL AND key IS NOT NULL GROUP BY 1, 2)
SELECT resource, key_norm, estimate, CAST(estimate AS DOUBLE) / total AS share
FROM c, n WHERE estimate > 0.01 * total
