-- Columns added, removed or retyped between successive snapshots of each table.
WITH cols AS (
    SELECT table_name, snapshot_at, column_name, any_value(data_type) AS data_type FROM schema_snapshots GROUP BY 1, 2, 3
), snaps AS (
    SELECT table_name, snapshot_at, lag(snapshot_at) OVER (PARTITION BY table_name ORDER BY snapshot_at) AS previous_snapshot_at
    FROM (SELECT DISTINCT table_name, snapshot_at FROM cols)
), pairs AS (SELECT * FROM snaps WHERE previous_snapshot_at IS NOT NULL),
new AS (SELECT p.table_name, p.snapshot_at, p.previous_snapshot_at, c.column_name, c.data_type AS new_type FROM pairs p JOIN cols c USING (table_name, snapshot_at)),
old AS (SELECT p.table_name, p.snapshot_at, p.previous_snapshot_at, c.column_name, c.data_type AS old_type FROM pairs p JOIN cols c ON c.table_name = p.table_name AND c.snapshot_at = p.previous_snapshot_at),
both_sides AS (
    SELECT coalesce(n.table_name, o.table_name) AS table_name, coalesce(n.snapshot_at, o.snapshot_at) AS snapshot_at,
           coalesce(n.previous_snapshot_at, o.previous_snapshot_at) AS previous_snapshot_at, coalesce(n.column_name, o.column_name) AS column_name,
           o.old_type, n.new_type
    FROM new n FULL OUTER JOIN old o ON n.table_name = o.table_name AND n.snapshot_at = o.snapshot_at AND n.column_name = o.column_name
)
SELECT table_name, CAST(timezone('UTC', snapshot_at) AS TIMESTAMP) AS snapshot_at, CAST(timezone('UTC', previous_snapshot_at) AS TIMESTAMP) AS previous_snapshot_at,
       column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change, old_type, new_type
FROM both_sides WHERE old_type IS NULL OR new_type IS NULL OR old_type <> new_type
