-- Commits per table and UTC day, split by operation.
SELECT table_name, CAST(timezone('UTC', committed_at) AS DATE) AS day, count(*) AS commits,
       count(*) FILTER (WHERE operation = 'append') AS appends,
       count(*) FILTER (WHERE operation = 'replace') AS replaces
FROM table_snapshots GROUP BY ALL
