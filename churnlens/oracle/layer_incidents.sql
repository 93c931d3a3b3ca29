-- Open incidents of the gold layer's tables, newest first, ranked per table.
WITH cur AS (
    SELECT * FROM incidents WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), ranked AS (
    SELECT table_name, id, CAST(row_number() OVER (PARTITION BY table_name ORDER BY created_at DESC, id) AS INTEGER) AS rank,
           CAST(timezone('UTC', created_at) AS TIMESTAMP) AS created_at, severity, type
    FROM cur WHERE layer = 'gold' AND status = 'OPEN'
)
SELECT * FROM ranked WHERE rank <= 100
