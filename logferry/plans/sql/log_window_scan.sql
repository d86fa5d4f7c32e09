-- Records of shop.payments that arrived in [2025-02-10 06:00, 2025-02-10 18:00): the running
-- maximum timestamp of their partition, in offset order, lies in the window.
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records WHERE topic = 'shop.payments'
), m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high
  FROM d
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestamp_type,
       "key", "value"
FROM m
WHERE high >= TIMESTAMPTZ '2025-02-10 06:00:00+00' AND high < TIMESTAMPTZ '2025-02-10 18:00:00+00'
