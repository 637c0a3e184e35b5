-- Jobs that were not accepted within an hour of their first message.
WITH jobs AS (
  SELECT upper(rtrim(job_no)) AS job_no, min(sent_at) AS first_sent_at FROM job_messages GROUP BY 1),
acks AS (SELECT DISTINCT * FROM responses WHERE resource = 'job_ack'),
answers AS (
  SELECT j.*, a.status, a.received_at, a.received_at BETWEEN first_sent_at AND first_sent_at + INTERVAL 1 HOUR AS in_time
  FROM jobs j LEFT JOIN acks a ON upper(rtrim(a.key)) = j.job_no)
SELECT job_no, first_sent_at, count(*) FILTER (WHERE in_time AND status IS DISTINCT FROM 200) AS refusals,
       min(received_at) FILTER (WHERE status = 200 AND received_at > first_sent_at + INTERVAL 1 HOUR) AS accepted_at
FROM answers GROUP BY job_no, first_sent_at HAVING count(*) FILTER (WHERE in_time AND status = 200) = 0
