-- Records more than 600,000 ms behind the greatest timestamp at lower offsets of their partition.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
h AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM d
), l AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts_utc,
         (epoch_us(high) - epoch_us("timestamp")) // 1000 AS lateness_ms
  FROM h WHERE high IS NOT NULL
)
SELECT topic, "partition", "offset", ts_utc AS "timestamp", lateness_ms FROM l WHERE lateness_ms > 600000
