-- One conformed row per bronze customer row.
WITH rows AS (
    SELECT *, lower(replace(regexp_replace(monthly_recurring_revenue, '^\s+|\s+$', '', 'g'), ',', '')) AS t FROM churn_records
)
SELECT
    trim(customer_id, ' ') AS customer_id,
    trim(subscription_id, ' ') AS subscription_id,
    CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
         THEN CAST(timezone('UTC', TRY_CAST(signup_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS signup_ts,
    CASE WHEN regexp_full_match(churn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
         THEN CAST(timezone('UTC', TRY_CAST(churn_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS churn_ts,
    upper(trim(region, ' ')) AS region,
    lower(trim(product_tier, ' ')) AS product_tier,
    CAST(round(CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?')
         THEN CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE)
              * CASE regexp_extract(t, '(k|m|mio|million)$', 1) WHEN 'k' THEN 1000.0 WHEN '' THEN 1.0 ELSE 1000000.0 END
    END, 2) AS DECIMAL(18, 2)) AS monthly_recurring_revenue,
    churn_date IS NOT NULL AS is_churned,
    ingestion_run_id,
    CAST(timezone('UTC', ingested_at_utc) AS TIMESTAMP) AS ingested_at_utc
FROM rows
