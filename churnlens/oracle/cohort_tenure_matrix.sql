-- Share of each signup-month cohort whose tenure ends in each 30-day bucket.
WITH raw_latest AS (
    SELECT * EXCLUDE (customer_id), trim(customer_id, ' ') AS customer_id FROM churn_records WHERE trim(customer_id, ' ') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(customer_id, ' ') ORDER BY ingested_at_utc DESC, ingestion_run_id DESC,
        subscription_id DESC NULLS LAST, signup_date DESC NULLS LAST, churn_date DESC NULLS LAST, region DESC NULLS LAST,
        product_tier DESC NULLS LAST, monthly_recurring_revenue DESC NULLS LAST) = 1
), rcust AS (
    SELECT customer_id,
           CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN CAST(timezone('UTC', TRY_CAST(signup_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS signup_date,
           CASE WHEN regexp_full_match(churn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN CAST(timezone('UTC', TRY_CAST(churn_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS churn_date,
           CASE WHEN region IS NULL OR region = 'NaN' THEN 'Unknown' ELSE region END AS region,
           coalesce(array_to_string(list_transform(string_split(lower(product_tier), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), 'Unknown') AS product_tier,
           CASE WHEN monthly_recurring_revenue IS NULL THEN 0.0 WHEN regexp_full_match(CASE WHEN right(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), 1) IN ('K', 'M') THEN left(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), length(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M')) - 1) ELSE replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M') END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CASE WHEN right(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), 1) IN ('K', 'M') THEN left(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), length(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M')) - 1) ELSE replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M') END AS DOUBLE) * CASE right(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), 1) WHEN 'K' THEN 1000.0 WHEN 'M' THEN 1000000.0 ELSE 1.0 END END AS monthly_recurring_revenue,
           CASE WHEN monthly_recurring_revenue IS NULL THEN false ELSE NOT coalesce(regexp_full_match(CASE WHEN right(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), 1) IN ('K', 'M') THEN left(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), length(replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M')) - 1) ELSE replace(replace(regexp_replace(upper(monthly_recurring_revenue), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M') END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) END AS amount_rejected,
           CASE WHEN regexp_full_match(churn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN CAST(timezone('UTC', TRY_CAST(churn_date AS TIMESTAMPTZ)) AS TIMESTAMP) END IS NOT NULL AS churned
    FROM raw_latest
), raw_inv AS (
    SELECT * EXCLUDE (invoice_id), trim(invoice_id, ' ') AS invoice_id FROM invoices WHERE trim(invoice_id, ' ') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(invoice_id, ' ') ORDER BY synced_at DESC, ingested_at_utc DESC,
        customer_id DESC NULLS LAST, invoice_date DESC NULLS LAST, invoice_amount DESC NULLS LAST) = 1
), rinv AS (
    SELECT invoice_id, trim(customer_id, ' ') AS customer_id, CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN CAST(timezone('UTC', TRY_CAST(invoice_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS invoice_date,
           CASE WHEN invoice_amount IS NULL THEN 0.0 WHEN regexp_full_match(CASE WHEN right(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), 1) IN ('K', 'M') THEN left(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), length(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M')) - 1) ELSE replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M') END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CASE WHEN right(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), 1) IN ('K', 'M') THEN left(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), length(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M')) - 1) ELSE replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M') END AS DOUBLE) * CASE right(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), 1) WHEN 'K' THEN 1000.0 WHEN 'M' THEN 1000000.0 ELSE 1.0 END END AS invoice_amount, CASE WHEN invoice_amount IS NULL THEN false ELSE NOT coalesce(regexp_full_match(CASE WHEN right(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), 1) IN ('K', 'M') THEN left(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M'), length(replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M')) - 1) ELSE replace(replace(regexp_replace(upper(invoice_amount), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M') END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) END AS amount_rejected
    FROM raw_inv
), rpro AS (
    SELECT trim(promotion_id, ' ') AS promotion_id, trim(customer_id, ' ') AS customer_id, coalesce(CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(promotion_start_date, '%Y-%m-%d') END, CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(promotion_start_date, '%d/%m/%Y') END, CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(promotion_start_date, '%Y/%m/%d') END) AS start_date,
           CASE WHEN isnan(discount_percent) THEN NULL ELSE discount_percent END AS discount_percent
    FROM promotions
),
rows AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
           CAST(least(floor(greatest(floor((epoch_us(coalesce(churn_date, TIMESTAMP '2024-12-31')) - epoch_us(signup_date)) / 86400000000.0) / 30.0, 0.0)), 24) AS INTEGER) AS tenure_bucket
    FROM rcust WHERE signup_date IS NOT NULL
), cells AS (SELECT cohort_month, tenure_bucket, count(*) AS n FROM rows GROUP BY 1, 2),
sizes AS (SELECT cohort_month, sum(n) AS size FROM cells GROUP BY 1),
buckets AS (SELECT DISTINCT tenure_bucket FROM cells)
SELECT s.cohort_month, b.tenure_bucket, round_even(coalesce(c.n, 0) / s.size, 3) AS share
FROM sizes s CROSS JOIN buckets b LEFT JOIN cells c ON c.cohort_month = s.cohort_month AND c.tenure_bucket = b.tenure_bucket
