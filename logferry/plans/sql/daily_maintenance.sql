-- Per table: partitions to compact, snapshots to expire, files they free, orphans under its folder.
WITH RECURSIVE s AS (
  SELECT DISTINCT snapshot_id, table_name, parent_id, sequence_number, committed_at, manifest_list
  FROM table_snapshots
), cur AS (
  SELECT arg_max(snapshot_id, sequence_number) AS snapshot_id FROM s GROUP BY table_name
), x AS (
  SELECT snapshot_id, table_name, manifest_list,
         committed_at < TIMESTAMPTZ '2025-02-17 03:00:00+00' - INTERVAL 604800000 MILLISECOND
           AND snapshot_id NOT IN (SELECT snapshot_id FROM cur) AS expiring
  FROM s
), anc(target, snapshot_id, parent_id, dist) AS (
  SELECT snapshot_id, snapshot_id, parent_id, 0 FROM s
  UNION ALL
  SELECT a.target, p.snapshot_id, p.parent_id, a.dist + 1 FROM anc a JOIN s p ON p.snapshot_id = a.parent_id
), e AS (
  SELECT DISTINCT *, regexp_replace(file_path, '^s3a://', 's3://') AS norm FROM snapshot_entries
), refs AS (
  SELECT a.target, e.norm,
         min(a.dist) FILTER (WHERE status = 'ADDED') AS added,
         min(a.dist) FILTER (WHERE status = 'DELETED') AS deleted
  FROM anc a JOIN e ON e.snapshot_id = a.snapshot_id GROUP BY ALL
), live AS (
  SELECT r.target, r.norm, x.expiring, x.table_name FROM refs r JOIN x ON x.snapshot_id = r.target
  WHERE added IS NOT NULL AND (deleted IS NULL OR added <= deleted)
), freed AS (
  SELECT table_name, norm FROM live GROUP BY table_name, norm
  HAVING bool_or(expiring) AND NOT bool_or(NOT expiring)
)
, freed_rows AS (
  SELECT f.table_name, f.norm FROM freed f WHERE EXISTS (SELECT 1 FROM e WHERE e.norm = f.norm AND e.status = 'ADDED')
  UNION ALL SELECT table_name, manifest_list FROM x WHERE expiring
), chain(table_name, snapshot_id, parent_id, dist) AS (
  SELECT s.table_name, s.snapshot_id, s.parent_id, 0 FROM s JOIN cur USING (snapshot_id)
  UNION ALL
  SELECT c.table_name, p.snapshot_id, p.parent_id, c.dist + 1 FROM chain c JOIN s p ON p.snapshot_id = c.parent_id
), cf0 AS (
  SELECT c.table_name, e.norm,
         min(c.dist) FILTER (WHERE status = 'ADDED') AS added,
         min(c.dist) FILTER (WHERE status = 'DELETED') AS deleted,
         arg_min(struct_pack(event_date := e.event_date, record_count := e.record_count,
                             file_size_bytes := e.file_size_bytes), c.dist) FILTER (WHERE status = 'ADDED') AS entry
  FROM chain c JOIN e ON e.snapshot_id = c.snapshot_id GROUP BY ALL
), cf AS (
  SELECT table_name, entry.event_date AS event_date, entry.file_size_bytes AS file_size_bytes
  FROM cf0 WHERE added IS NOT NULL AND (deleted IS NULL OR added <= deleted)
), plan AS (
  SELECT table_name, event_date FROM cf WHERE file_size_bytes < 134217728
  GROUP BY table_name, event_date HAVING count(*) >= 2
), named AS (
  SELECT regexp_replace(file_path, '^s3a://', 's3://') AS norm FROM snapshot_entries
  UNION SELECT regexp_replace(manifest_list, '^s3a://', 's3://') FROM table_snapshots
), orphans AS (
  SELECT DISTINCT ON (path) 'lake.raw.' || regexp_extract(path, '/warehouse/raw/([^/]+)/', 1) AS table_name
  FROM storage_objects
  WHERE modified_at < TIMESTAMPTZ '2025-02-17 03:00:00+00' - INTERVAL 3 DAY
    AND regexp_replace(path, '^s3a://', 's3://') NOT IN (SELECT norm FROM named)
), tables AS (SELECT DISTINCT table_name FROM s)
SELECT t.table_name,
       (SELECT count(*) FROM plan p WHERE p.table_name = t.table_name) AS compact_partitions_planned,
       (SELECT count(*) FROM x WHERE x.table_name = t.table_name AND x.expiring) AS expired_snapshots,
       (SELECT count(*) FROM freed_rows f WHERE f.table_name = t.table_name) AS freed_files,
       (SELECT count(*) FROM orphans o WHERE o.table_name = t.table_name) AS orphan_files
FROM tables t
