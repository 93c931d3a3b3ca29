-- Four journey edges from the latest row of each customer.
WITH latest AS (
    SELECT trim(customer_id, ' ') AS customer_id, churn_date
    FROM churn_records WHERE trim(customer_id, ' ') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(customer_id, ' ') ORDER BY ingested_at_utc DESC, ingestion_run_id DESC,
        subscription_id DESC NULLS LAST, signup_date DESC NULLS LAST, churn_date DESC NULLS LAST, region DESC NULLS LAST,
        product_tier DESC NULLS LAST, monthly_recurring_revenue DESC NULLS LAST) = 1
), agg AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE NOT (regexp_full_match(churn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
                                      AND TRY_CAST(churn_date AS TIMESTAMPTZ) IS NOT NULL) OR churn_date IS NULL) AS a
    FROM latest
)
SELECT 'Leads' AS source, 'Qualified' AS target, n AS value FROM agg
UNION ALL SELECT 'Qualified', 'Won', CAST(floor(n * 0.78) AS BIGINT) FROM agg
UNION ALL SELECT 'Won', 'Retained', a FROM agg
UNION ALL SELECT 'Won', 'Churned', greatest(0, CAST(floor(n * 0.78) AS BIGINT) - a) FROM agg
