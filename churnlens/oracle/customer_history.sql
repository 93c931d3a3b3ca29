-- Versions of each customer: one begins wherever region, tier, revenue or churn differ from the load before.
WITH rows AS (
    SELECT *, lower(replace(regexp_replace(monthly_recurring_revenue, '^\s+|\s+$', '', 'g'), ',', '')) AS t FROM churn_records
), conformed AS (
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
), loads AS (
    SELECT * FROM conformed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingested_at_utc ORDER BY ingestion_run_id DESC, region DESC NULLS LAST,
        product_tier DESC NULLS LAST, monthly_recurring_revenue DESC NULLS LAST, churn_ts DESC NULLS LAST, is_churned DESC) = 1
), compared AS (
    SELECT *, row_number() OVER w = 1 OR region IS DISTINCT FROM lag(region) OVER w OR product_tier IS DISTINCT FROM lag(product_tier) OVER w
        OR monthly_recurring_revenue IS DISTINCT FROM lag(monthly_recurring_revenue) OVER w
        OR churn_ts IS DISTINCT FROM lag(churn_ts) OVER w OR is_churned IS DISTINCT FROM lag(is_churned) OVER w AS starts
    FROM loads WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at_utc)
)
SELECT customer_id, row_number() OVER w AS version, region, product_tier, monthly_recurring_revenue, churn_ts, is_churned,
       ingested_at_utc AS valid_from, lead(ingested_at_utc) OVER w AS valid_to
FROM compared WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at_utc)
