-- Depth of every snapshot and whether it lies on its table's current chain.
WITH RECURSIVE s AS (
  SELECT DISTINCT snapshot_id, table_name, parent_id, sequence_number FROM table_snapshots
), cur AS (
  SELECT arg_max(snapshot_id, sequence_number) AS snapshot_id FROM s GROUP BY table_name
), chain(snapshot_id, parent_id) AS (
  SELECT s.snapshot_id, s.parent_id FROM s JOIN cur USING (snapshot_id)
  UNION ALL
  SELECT p.snapshot_id, p.parent_id FROM chain c JOIN s p ON p.snapshot_id = c.parent_id
), depth(snapshot_id, d) AS (
  SELECT snapshot_id, 0 FROM s
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT snapshot_id FROM s)
  UNION ALL
  SELECT s.snapshot_id, depth.d + 1 FROM s JOIN depth ON s.parent_id = depth.snapshot_id
)
SELECT s.snapshot_id, s.table_name, CAST(depth.d AS BIGINT) AS depth,
       s.snapshot_id IN (SELECT snapshot_id FROM chain) AS is_current_ancestor
FROM s JOIN depth USING (snapshot_id)
