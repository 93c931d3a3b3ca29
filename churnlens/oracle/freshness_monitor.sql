-- Age of the newest loaded row of each bronze and silver table as of 2025-01-15 12:00.
WITH newest AS (
    SELECT 'bronze_churn' AS monitored_table, max(ingested_at_utc) AS newest_ts FROM churn_records
    UNION ALL SELECT 'bronze_billing', max(ingested_at_utc) FROM invoices
    UNION ALL SELECT 'silver_customers', max(ingested_at_utc) FROM churn_records WHERE trim(customer_id, ' ') IS NOT NULL
    UNION ALL SELECT 'silver_billing', max(ingested_at_utc) FROM invoices WHERE trim(invoice_id, ' ') IS NOT NULL
), rules(monitored_table, limit_minutes) AS (
    VALUES ('bronze_churn', 60), ('bronze_billing', 90), ('silver_customers', 120), ('silver_billing', 120)
), aged AS (
    SELECT r.monitored_table, n.newest_ts, CAST(r.limit_minutes AS BIGINT) AS limit_minutes,
           CAST(greatest(0, floor((epoch_us(TIMESTAMPTZ '2025-01-15 12:00:00+00') - epoch_us(n.newest_ts)) / 60000000.0)) AS BIGINT) AS age_minutes
    FROM rules r LEFT JOIN newest n USING (monitored_table)
)
SELECT monitored_table, CAST(timezone('UTC', newest_ts) AS TIMESTAMP) AS newest_ts, limit_minutes, age_minutes,
       greatest(0, age_minutes - limit_minutes) AS late_minutes,
       CASE WHEN newest_ts IS NULL THEN 'unknown' WHEN greatest(0, age_minutes - limit_minutes) = 0 THEN 'fresh' ELSE 'late' END AS status
FROM aged
