-- Files that appends on each table's current chain added after the reader's last visit.
WITH RECURSIVE s AS (
  SELECT DISTINCT snapshot_id, table_name, parent_id, sequence_number, committed_at, operation FROM table_snapshots
), cur AS (
  SELECT arg_max(snapshot_id, sequence_number) AS snapshot_id FROM s GROUP BY table_name
), chain(snapshot_id, parent_id) AS (
  SELECT s.snapshot_id, s.parent_id FROM s JOIN cur USING (snapshot_id)
  UNION ALL
  SELECT p.snapshot_id, p.parent_id FROM chain c JOIN s p ON p.snapshot_id = c.parent_id
)
SELECT s.table_name, e.file_path, e.snapshot_id, e.event_date, e.record_count
FROM snapshot_entries e
JOIN s USING (snapshot_id)
WHERE e.status = 'ADDED' AND s.operation = 'append' AND s.committed_at > TIMESTAMPTZ '2025-02-10 12:00:00+00'
  AND s.snapshot_id IN (SELECT snapshot_id FROM chain)
QUALIFY row_number() OVER (
  PARTITION BY s.table_name, replace(e.file_path, 's3a://', 's3://') ORDER BY s.sequence_number) = 1
