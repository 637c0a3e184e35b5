-- The payload log of the landed replies.
WITH d AS (SELECT DISTINCT resource, key, status, status_text, body, received_at FROM responses)
SELECT received_at AS logged_at, body AS json,
       CASE resource WHEN 'report' THEN 'open-order report received'
                     WHEN 'order' THEN 'sales order received'
                     WHEN 'job_ack' THEN 'job message acknowledgement received'
                     WHEN 'item' THEN 'item fetch failed'
                     WHEN 'job' THEN 'job fetch failed'
                     WHEN 'recipe' THEN 'recipe fetch failed' END AS comment,
       resource, key
FROM d
WHERE resource IN ('report', 'order', 'job_ack')
   OR (resource IN ('item', 'job', 'recipe') AND (status IS NULL OR status <> 200))
