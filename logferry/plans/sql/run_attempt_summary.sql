-- Scheduled slots per topic by outcome: first-try and retried successes, failures, open slots.
-- A topic without scheduled runs has zeros.
WITH s AS (
  SELECT topic, interval_start,
         bool_or(state IN ('running', 'queued')) AS is_open,
         min(try_number) FILTER (WHERE state = 'success') AS ok_try,
         count(*) AS attempts
  FROM load_runs WHERE run_type = 'scheduled' GROUP BY ALL
)
SELECT t.topic, count(s.topic) AS slots,
       count(s.topic) FILTER (WHERE NOT is_open AND ok_try = 1) AS first_try,
       count(s.topic) FILTER (WHERE NOT is_open AND ok_try > 1) AS retried,
       count(s.topic) FILTER (WHERE NOT is_open AND ok_try IS NULL) AS failed,
       count(s.topic) FILTER (WHERE is_open) AS "open",
       coalesce(sum(attempts), 0) AS attempts
FROM (SELECT DISTINCT topic FROM load_runs) t LEFT JOIN s ON s.topic = t.topic GROUP BY t.topic
