-- Rows that the retention policy removes on 2025-01-15: of customers erased 30 days before, else older than 12 months.
WITH erased AS (
    SELECT DISTINCT trim(customer_id, ' ') AS id FROM erasure_requests
    WHERE lower(status) <> 'rejected' AND CAST(timezone('UTC', requested_at) AS TIMESTAMP) <= TIMESTAMP '2024-12-16'
), feeds AS (
    SELECT 'churn_records' AS table_name, customer_id, ingested_at_utc FROM churn_records
    UNION ALL SELECT 'promotions', customer_id, ingested_at_utc FROM promotions
    UNION ALL SELECT 'invoices', customer_id, ingested_at_utc FROM invoices
), judged AS (
    SELECT table_name, CASE WHEN coalesce(trim(customer_id, ' ') IN (SELECT id FROM erased), false) THEN 'erased'
                            WHEN CAST(timezone('UTC', ingested_at_utc) AS TIMESTAMP) < TIMESTAMP '2024-01-15' THEN 'expired' END AS reason
    FROM feeds
)
SELECT t.table_name, r.reason, (SELECT count(*) FROM judged j WHERE j.table_name = t.table_name AND j.reason = r.reason) AS removed_rows
FROM (VALUES ('churn_records'), ('promotions'), ('invoices')) t(table_name), (VALUES ('expired'), ('erased')) r(reason)
