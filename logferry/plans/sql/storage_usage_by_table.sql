-- Per table: objects and bytes listed, bytes of current files, bytes no metadata names.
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
, o AS (
  SELECT DISTINCT ON (path) *, regexp_replace(path, '^s3a://', 's3://') AS norm,
         'lake.raw.' || regexp_extract(path, '/warehouse/raw/([^/]+)/', 1) AS owner
  FROM storage_objects
), named AS (
  SELECT regexp_replace(file_path, '^s3a://', 's3://') AS norm FROM snapshot_entries
  UNION SELECT regexp_replace(manifest_list, '^s3a://', 's3://') FROM table_snapshots
), u AS (
  SELECT owner AS table_name, count(*) AS listed_objects, sum(size_bytes) AS listed_bytes,
         coalesce(sum(size_bytes) FILTER (WHERE norm IN (SELECT norm FROM cf)), 0) AS current_bytes,
         coalesce(sum(size_bytes) FILTER (WHERE norm NOT IN (SELECT norm FROM named)), 0) AS unreferenced_bytes
  FROM o GROUP BY owner
)
SELECT t.table_name, coalesce(listed_objects, 0) AS listed_objects, coalesce(listed_bytes, 0) AS listed_bytes,
       coalesce(current_bytes, 0) AS current_bytes, coalesce(unreferenced_bytes, 0) AS unreferenced_bytes
FROM (SELECT DISTINCT table_name FROM table_snapshots) t LEFT JOIN u USING (table_name)
