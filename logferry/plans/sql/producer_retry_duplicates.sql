-- Later copies of a record (same key and value) within a topic partition.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
g AS (
  SELECT *, min("offset") OVER (PARTITION BY topic, "partition", "key", "value") AS original_offset
  FROM d
)
SELECT topic, "partition", "offset", original_offset FROM g WHERE "offset" > original_offset
