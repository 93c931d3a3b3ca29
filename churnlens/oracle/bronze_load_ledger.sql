-- Rows per bronze run and table.
SELECT ingestion_run_id AS run_id, 'churn' AS table_name, count(*) AS rows_ingested FROM churn_records GROUP BY 1
UNION ALL
SELECT ingestion_run_id, 'promotions', count(*) FROM promotions GROUP BY 1
UNION ALL
SELECT ingestion_run_id, 'billing', count(*) FROM invoices GROUP BY 1
