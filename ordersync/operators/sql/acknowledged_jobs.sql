-- Jobs whose latest acknowledgement has status 200.
WITH r AS (
    SELECT *, upper(rtrim(key)) AS key_norm FROM responses
    WHERE resource = 'job_ack' AND key IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key_norm
        ORDER BY received_at DESC, status DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM r)
SELECT key_norm AS job_no, received_at AS acknowledged_at
FROM ranked WHERE rn = 1 AND status = 200
