-- Keys fetched more than once, with the number of distinct successful bodies.
WITH d AS (SELECT DISTINCT resource, key, status, status_text, body, received_at FROM responses
           WHERE resource IS NOT NULL AND key IS NOT NULL)
SELECT resource, upper(rtrim(key)) AS key_norm, count(*) AS fetches,
       count(DISTINCT CASE WHEN status = 200 THEN body END) AS distinct_bodies,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM d GROUP BY resource, upper(rtrim(key)) HAVING count(*) > 1
