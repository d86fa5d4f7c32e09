-- Window [2025-02-08, 2025-02-09) of shop.orders with the absent offsets before each record.
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records WHERE topic = 'shop.orders'
), m AS (
  SELECT *,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high,
         coalesce("offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1, 0)
           AS missing_before
  FROM d
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestamp_type,
       "key", "value", missing_before
FROM m
WHERE high >= TIMESTAMPTZ '2025-02-08 00:00:00+00' AND high < TIMESTAMPTZ '2025-02-09 00:00:00+00'
