-- Records, value bytes and distinct keys per topic and 10-minute arrival window of the span.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high
  FROM d
)
SELECT topic, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', high), TIMESTAMP '2025-02-03 00:00:00')
         AS window_start,
       count(*) AS records, coalesce(sum(octet_length("value")), 0) AS value_bytes,
       count(DISTINCT "key") AS distinct_keys
FROM m
WHERE high >= TIMESTAMPTZ '2025-02-03 00:00:00+00' AND high < TIMESTAMPTZ '2025-02-17 00:00:00+00'
GROUP BY ALL
