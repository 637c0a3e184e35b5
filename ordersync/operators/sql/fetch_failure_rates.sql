-- Daily replies, failures and failure share per resource (distinct rows).
WITH d AS (SELECT DISTINCT resource, key, status, status_text, body, received_at FROM responses)
SELECT resource, CAST(received_at AS DATE) AS day,
       count(*) AS replies,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       CAST(count(*) FILTER (WHERE status IS NULL OR status <> 200) AS DOUBLE) / count(*) AS failure_rate
FROM d GROUP BY resource, CAST(received_at AS DATE)
