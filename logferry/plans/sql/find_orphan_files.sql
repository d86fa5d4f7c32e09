-- Stored objects older than 2025-02-17 03:00 minus 3 days that no metadata names.
WITH named AS (
  SELECT regexp_replace(file_path, '^s3a://', 's3://') AS norm FROM snapshot_entries
  UNION SELECT regexp_replace(manifest_list, '^s3a://', 's3://') FROM table_snapshots
)
SELECT DISTINCT ON (path) path, size_bytes, timezone('UTC', modified_at) AS modified_at FROM storage_objects
WHERE modified_at < TIMESTAMPTZ '2025-02-17 03:00:00+00' - INTERVAL 3 DAY
  AND regexp_replace(path, '^s3a://', 's3://') NOT IN (SELECT norm FROM named)
