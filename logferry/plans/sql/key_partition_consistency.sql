-- Keys found in two or more partitions of a topic.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records)
SELECT topic, decode("key") AS key_text, CAST(count(DISTINCT "partition") AS INTEGER) AS partitions,
       count(*) AS records
FROM d WHERE "key" IS NOT NULL
GROUP BY topic, "key" HAVING count(DISTINCT "partition") > 1
