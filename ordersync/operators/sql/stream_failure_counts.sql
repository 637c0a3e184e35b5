-- Replies and failures per resource and hour (distinct rows), every row in its own hour.
WITH d AS (SELECT DISTINCT resource, key, status, status_text, body, received_at FROM responses)
SELECT resource, date_trunc('hour', received_at) AS window_start, count(*) AS replies,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed
FROM d GROUP BY 1, 2
