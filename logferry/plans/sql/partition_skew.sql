-- Spread of records over each topic's partitions.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
p AS (SELECT topic, "partition", count(*) AS n FROM d GROUP BY ALL)
SELECT topic, CAST(count(*) AS INTEGER) AS partitions, max(n) AS max_records,
       sum(n) / count(*) AS mean_records, max(n) / (sum(n) / count(*)) AS skew
FROM p GROUP BY topic
