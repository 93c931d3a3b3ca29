-- The customer that each raw id in invoices and promotions means, and how it was recognised.
WITH known AS (
    SELECT DISTINCT trim(customer_id, ' ') AS id, translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM churn_records WHERE customer_id IS NOT NULL
), texts AS (
    SELECT 'invoices' AS source_table, customer_id AS raw, count(*) AS n FROM invoices GROUP BY ALL
    UNION ALL
    SELECT 'promotions', customer_id, count(*) FROM promotions GROUP BY ALL
), fits AS (
    SELECT source_table, raw, any_value(n) AS n, max(known.id) FILTER (WHERE known.id = trim(raw, ' ')) AS same, count(known.id) AS fitting, max(known.id) AS one
    FROM texts LEFT JOIN known ON known.folded = translate(trim(raw, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    GROUP BY source_table, raw
)
SELECT source_table, raw AS raw_customer_id, CASE WHEN same IS NOT NULL THEN same WHEN fitting = 1 THEN one END AS customer_id,
       CASE WHEN raw IS NULL THEN 'missing' WHEN same IS NOT NULL THEN 'exact' WHEN fitting = 1 THEN 'case'
            WHEN fitting > 1 THEN 'ambiguous' ELSE 'none' END AS match,
       n AS row_count
FROM fits
