-- Partitions with two or more current files under 128 MB, and the files they merge into.
WITH RECURSIVE s AS (
  SELECT DISTINCT snapshot_id, table_name, parent_id, sequence_number FROM table_snapshots
), cur AS (
  SELECT table_name, arg_max(snapshot_id, sequence_number) AS snapshot_id FROM s GROUP BY table_name
), chain(table_name, snapshot_id, parent_id, dist) AS (
  SELECT cur.table_name, s.snapshot_id, s.parent_id, 0 FROM s JOIN cur USING (snapshot_id)
  UNION ALL
  SELECT c.table_name, p.snapshot_id, p.parent_id, c.dist + 1
  FROM chain c JOIN s p ON p.snapshot_id = c.parent_id
), e AS (
  SELECT DISTINCT *, regexp_replace(file_path, '^s3a://', 's3://') AS norm FROM snapshot_entries
), f AS (
  SELECT c.table_name, e.norm,
         min(c.dist) FILTER (WHERE status = 'ADDED') AS added,
         min(c.dist) FILTER (WHERE status = 'DELETED') AS deleted,
         arg_min(struct_pack(file_path := e.file_path, event_date := e.event_date,
                             record_count := e.record_count, file_size_bytes := e.file_size_bytes),
                 c.dist) FILTER (WHERE status = 'ADDED') AS entry
  FROM chain c JOIN e ON e.snapshot_id = c.snapshot_id
  GROUP BY c.table_name, e.norm
)
, cf AS (
  SELECT table_name, entry.file_path AS file_path, entry.event_date AS event_date,
         entry.record_count AS record_count, entry.file_size_bytes AS file_size_bytes, norm
  FROM f WHERE added IS NOT NULL AND (deleted IS NULL OR added <= deleted)
)
SELECT table_name, event_date, count(*) AS candidate_files, sum(file_size_bytes) AS candidate_bytes,
       sum(record_count) AS candidate_records, CAST(ceil(sum(file_size_bytes) / 134217728) AS BIGINT) AS output_files
FROM cf WHERE file_size_bytes < 134217728
GROUP BY table_name, event_date HAVING count(*) >= 2
