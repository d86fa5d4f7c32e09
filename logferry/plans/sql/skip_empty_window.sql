-- For every spec topic and 10-minute window of the span: records that arrived, and emptiness.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
m AS (
  SELECT topic, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high
  FROM d
), c AS (
  SELECT topic, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', high), TIMESTAMP '2025-02-03 00:00:00')
           AS window_start, count(*) AS records
  FROM m
  WHERE high >= TIMESTAMPTZ '2025-02-03 00:00:00+00' AND high < TIMESTAMPTZ '2025-02-17 00:00:00+00'
  GROUP BY ALL
), g AS (
  SELECT DISTINCT s.topic, w.window_start
  FROM topic_specs s,
       (SELECT unnest(generate_series(TIMESTAMP '2025-02-03 00:00:00', TIMESTAMP '2025-02-16 23:50:00',
                                      INTERVAL 10 MINUTE)) AS window_start) w
)
SELECT g.topic, g.window_start, c.records IS NULL AS is_empty, coalesce(c.records, 0) AS records
FROM g LEFT JOIN c USING (topic, window_start)
