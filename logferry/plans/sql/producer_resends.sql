-- Records whose key and value arrived in the same partition at most two minutes before.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
a AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival FROM d
)
SELECT x.topic, x."partition", x."offset", min(y."offset") AS first_offset,
       epoch_us(x.arrival - min_by(y.arrival, y."offset")) // 1000 AS delay_ms
FROM a x JOIN a y ON x.topic = y.topic AND x."partition" = y."partition" AND y."offset" < x."offset"
  AND x."key" IS NOT DISTINCT FROM y."key" AND x."value" IS NOT DISTINCT FROM y."value"
  AND y.arrival >= x.arrival - INTERVAL 2 MINUTES
GROUP BY x.topic, x."partition", x."offset", x.arrival
