-- Keys holding at least 1% of their topic's records, with exact counts.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
t AS (SELECT topic, count(*) AS n FROM d GROUP BY topic),
k AS (SELECT topic, "key", count(*) AS c FROM d WHERE "key" IS NOT NULL GROUP BY ALL)
SELECT k.topic, decode("key") AS key_text, CAST(c AS DOUBLE) AS est_records
FROM k JOIN t USING (topic) WHERE c >= 0.01 * n
