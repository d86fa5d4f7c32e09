-- Deletion markers per topic partition.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE "value" IS NULL) AS tombstones,
       count(*) FILTER (WHERE "value" IS NULL AND "key" IS NULL) AS keyless_tombstones
FROM d GROUP BY topic, "partition"
