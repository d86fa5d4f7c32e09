-- The five busiest keys of each topic and their share of all its records.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
t AS (SELECT topic, count(*) AS all_records FROM d GROUP BY topic),
k AS (SELECT topic, "key", count(*) AS records FROM d WHERE "key" IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key") AS rnk FROM k)
SELECT r.topic, CAST(rnk AS INTEGER) AS "rank", decode("key") AS key_text, records,
       records / all_records AS share
FROM r JOIN t USING (topic) WHERE rnk <= 5
