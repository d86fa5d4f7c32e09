-- Snapshots committed before 2025-02-17 03:00 minus 7 days that are not their table's current one.
WITH cur AS (SELECT arg_max(snapshot_id, sequence_number) AS snapshot_id FROM table_snapshots GROUP BY table_name)
SELECT table_name, snapshot_id, timezone('UTC', committed_at) AS committed_at FROM table_snapshots
WHERE committed_at < TIMESTAMPTZ '2025-02-17 03:00:00+00' - INTERVAL 604800000 MILLISECOND
  AND snapshot_id NOT IN (SELECT snapshot_id FROM cur)
