-- The archived log with repeated exports removed.
SELECT DISTINCT ON (topic, "partition", "offset")
       topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestamp_type, "key",
       "value", headers
FROM log_records
