-- Per shop.orders partition: offsets a timestamp read of [2025-02-10 00:00, 01:00) resolves to.
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records WHERE topic = 'shop.orders'
), b AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-02-10 00:00:00+00') AS start_offset,
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-02-10 01:00:00+00') AS end_offset
  FROM d GROUP BY "partition"
)
SELECT b."partition", start_offset, end_offset,
       count(*) FILTER (WHERE d."offset" >= start_offset
                          AND (end_offset IS NULL OR d."offset" < end_offset)) AS records
FROM b JOIN d ON d."partition" = b."partition"
WHERE start_offset IS NOT NULL
GROUP BY b."partition", start_offset, end_offset
