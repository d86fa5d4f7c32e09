-- Each table's files at 2025-02-10 12:00: the current chain's last snapshot committed by then.
WITH RECURSIVE s AS (
  SELECT DISTINCT snapshot_id, table_name, parent_id, sequence_number, committed_at FROM table_snapshots
), cur AS (
  SELECT table_name, arg_max(snapshot_id, sequence_number) AS snapshot_id FROM s GROUP BY table_name
), chain(table_name, snapshot_id, parent_id, committed_at, dist) AS (
  SELECT cur.table_name, s.snapshot_id, s.parent_id, s.committed_at, 0 FROM s JOIN cur USING (snapshot_id)
  UNION ALL
  SELECT c.table_name, p.snapshot_id, p.parent_id, p.committed_at, c.dist + 1
  FROM chain c JOIN s p ON p.snapshot_id = c.parent_id
), at_t AS (
  SELECT table_name, arg_max(snapshot_id, committed_at) AS snapshot_id, arg_max(dist, committed_at) AS dist0
  FROM chain WHERE committed_at <= TIMESTAMPTZ '2025-02-10 12:00:00+00' GROUP BY table_name
), sub AS (
  SELECT c.table_name, a.snapshot_id AS target, c.snapshot_id, c.dist
  FROM chain c JOIN at_t a ON a.table_name = c.table_name AND c.dist >= a.dist0
), e AS (
  SELECT DISTINCT *, regexp_replace(file_path, '^s3a://', 's3://') AS norm FROM snapshot_entries
), f AS (
  SELECT sub.table_name, sub.target, e.norm,
         min(sub.dist) FILTER (WHERE status = 'ADDED') AS added,
         min(sub.dist) FILTER (WHERE status = 'DELETED') AS deleted,
         arg_min(struct_pack(file_path := e.file_path, record_count := e.record_count), sub.dist)
           FILTER (WHERE status = 'ADDED') AS entry
  FROM sub JOIN e ON e.snapshot_id = sub.snapshot_id
  GROUP BY ALL
)
SELECT table_name, target AS snapshot_id, entry.file_path AS file_path, entry.record_count AS record_count
FROM f WHERE added IS NOT NULL AND (deleted IS NULL OR added <= deleted)
