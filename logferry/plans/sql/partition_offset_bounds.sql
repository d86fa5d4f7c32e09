-- Offset and time bounds per topic partition.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, timezone('UTC', min("timestamp")) AS first_timestamp,
       timezone('UTC', max("timestamp")) AS last_timestamp
FROM d GROUP BY topic, "partition"
