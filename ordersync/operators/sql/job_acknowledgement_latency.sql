-- Seconds from each job message to its first acknowledgement before the job's next message.
WITH sent AS (SELECT DISTINCT *, upper(rtrim(job_no)) AS job FROM job_messages),
acks AS (SELECT upper(rtrim(key)) AS job, received_at FROM responses WHERE resource = 'job_ack' AND status = 200),
times AS (SELECT job, sent_at, lead(sent_at) OVER (PARTITION BY job ORDER BY sent_at) AS next_sent
          FROM (SELECT DISTINCT job, sent_at FROM sent)),
firsts AS (SELECT t.job, t.sent_at, min(a.received_at) AS acked
           FROM times t JOIN acks a ON a.job = t.job AND a.received_at >= t.sent_at
                                   AND (t.next_sent IS NULL OR a.received_at < t.next_sent)
           GROUP BY t.job, t.sent_at)
SELECT warehouse_code, CAST(sent_at AS DATE) AS day, count(*) AS messages, count(acked) AS acknowledged,
       sum(date_diff('microsecond', sent_at, acked)) / 1e6 / nullif(count(acked), 0) AS mean_seconds,
       max(date_diff('microsecond', sent_at, acked) / 1e6) AS max_seconds
FROM sent LEFT JOIN firsts USING (job, sent_at) GROUP BY warehouse_code, day
