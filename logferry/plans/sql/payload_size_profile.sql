-- Message size profile per topic.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records)
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE "value" IS NULL) AS tombstones,
       count(*) FILTER (WHERE octet_length("value") > 16384) AS over_16kb,
       sum(octet_length("value")) AS total_bytes, min(octet_length("value")) AS min_bytes,
       max(octet_length("value")) AS max_bytes, avg(octet_length("value")) AS avg_bytes
FROM d GROUP BY topic
