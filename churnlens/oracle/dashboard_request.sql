-- Counts and KPIs of the EU / Pro view of Q1 2024.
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
kc AS (
    SELECT * FROM rcust WHERE region = 'EU' AND product_tier = 'Pro'
      AND coalesce(signup_date < TIMESTAMP '2024-04-01', true) AND coalesce(churn_date >= TIMESTAMP '2024-01-01', true)
), ki AS (
    SELECT * FROM rinv WHERE invoice_date >= TIMESTAMP '2024-01-01' AND invoice_date < TIMESTAMP '2024-04-01' AND customer_id IN (SELECT customer_id FROM kc)
), kp AS (
    SELECT * FROM rpro WHERE start_date >= TIMESTAMP '2024-01-01' AND start_date < TIMESTAMP '2024-04-01' AND customer_id IN (SELECT customer_id FROM kc)
),
ca AS (
    SELECT count(*) AS customer_count, avg(CAST(churned AS DOUBLE)) AS churn, sum(monthly_recurring_revenue) AS mrr_sum,
           avg(monthly_recurring_revenue) AS mrr_mean, sum(CASE WHEN churned THEN monthly_recurring_revenue END) AS lost
    FROM kc 
), pa AS (
    SELECT avg(CASE WHEN discount_percent IS NOT NULL THEN least(greatest(discount_percent, 0.0), 100.0) END) AS clip, avg(discount_percent) AS mean_dp FROM (SELECT discount_percent FROM kp) 
), k0 AS (
    SELECT ca.*, pa.clip, pa.mean_dp,
           CASE WHEN mrr_sum > 0 THEN (mrr_sum + coalesce(pa.clip / 100.0 * mrr_sum * 0.08, 0.0) - coalesce(lost, 0.0)) / mrr_sum ELSE 1.0 END AS nrr
    FROM ca CROSS JOIN pa
), kpis AS (
    SELECT customer_count, coalesce(churn, 0.0) AS churn_rate, nrr,
           coalesce(18.0 * mrr_mean / greatest(350.0, 0.65 * mrr_mean), 0.0) AS ltv_cac,
           CASE WHEN mean_dp > 0 THEN 100.0 * (nrr - 1) / mean_dp ELSE 0.0 END AS discount_efficiency
    FROM k0
)
SELECT (SELECT count(*) FROM kc) AS customers, (SELECT count(*) FROM ki) AS invoices, (SELECT count(*) FROM kp) AS promotions,
       churn_rate, nrr, ltv_cac, discount_efficiency, greatest(0.0, 0.25 - discount_efficiency / 10.0) AS margin_risk,
       least(greatest(nrr - churn_rate, 0.0), 1.0) AS expansion_readiness
FROM kpis
