-- Slots of each spec topic from 2025-02-03 that no successful run covers and none is working on.
WITH slots AS (
  SELECT DISTINCT t.topic, g.s AS interval_start, g.s + INTERVAL 10 MINUTE AS interval_end
  FROM topic_specs t,
       (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-03 00:00:00+00', TIMESTAMPTZ '2025-02-16 23:50:00+00',
                                      INTERVAL 10 MINUTE)) AS s) g
), cov AS (
  SELECT sl.topic, sl.interval_start, sl.interval_end,
         bool_or(r.state = 'success') AS loaded,
         bool_or(r.state IN ('running', 'queued')) AS busy,
         count(r.run_id) AS runs
  FROM slots sl LEFT JOIN load_runs r
    ON r.topic = sl.topic AND r.interval_start <= sl.interval_start AND r.interval_end >= sl.interval_end
  GROUP BY ALL
)
SELECT topic, timezone('UTC', interval_start) AS interval_start,
       timezone('UTC', interval_end) AS interval_end, CASE WHEN runs > 0 THEN 'failed' ELSE 'never_run' END AS reason
FROM cov WHERE NOT coalesce(loaded, false) AND NOT coalesce(busy, false)
