-- Customer share per discount band against the fixed baseline.
WITH customers AS (
    SELECT trim(customer_id, ' ') AS customer_id, trim(subscription_id, ' ') AS subscription_id,
           CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN CAST(timezone('UTC', TRY_CAST(signup_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS signup_ts,
           CASE WHEN regexp_full_match(churn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN CAST(timezone('UTC', TRY_CAST(churn_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS churn_ts,
           upper(trim(region, ' ')) AS region, lower(trim(product_tier, ' ')) AS product_tier,
           CAST(round(CASE WHEN regexp_full_match(lower(replace(regexp_replace(monthly_recurring_revenue, '^\s+|\s+$', '', 'g'), ',', '')), '([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?') THEN CAST(regexp_extract(lower(replace(regexp_replace(monthly_recurring_revenue, '^\s+|\s+$', '', 'g'), ',', '')), '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) * CASE regexp_extract(lower(replace(regexp_replace(monthly_recurring_revenue, '^\s+|\s+$', '', 'g'), ',', '')), '(k|m|mio|million)$', 1) WHEN 'k' THEN 1000.0 WHEN '' THEN 1.0 ELSE 1000000.0 END END, 2) AS DECIMAL(18, 2)) AS monthly_recurring_revenue,
           churn_date IS NOT NULL AS is_churned, ingestion_run_id, CAST(timezone('UTC', ingested_at_utc) AS TIMESTAMP) AS ingested_at_utc
    FROM churn_records
), snapshot AS (
    SELECT * FROM customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at_utc DESC, ingestion_run_id DESC,
        subscription_id DESC NULLS LAST, signup_ts DESC NULLS LAST, churn_ts DESC NULLS LAST, region DESC NULLS LAST,
        product_tier DESC NULLS LAST, monthly_recurring_revenue DESC NULLS LAST, is_churned DESC) = 1
), promos AS (
    SELECT trim(promotion_id, ' ') AS promotion_id, trim(customer_id, ' ') AS customer_id, trim(discount_type, ' ') AS discount_type,
           TRY_CAST(CASE WHEN isnan(discount_percent) THEN NULL ELSE discount_percent END AS DECIMAL(5, 2)) AS discount_percent,
           coalesce(CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(promotion_start_date, '%Y-%m-%d') END, CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(promotion_start_date, '%d/%m/%Y') END, CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(promotion_start_date, '%Y/%m/%d') END) AS promotion_start_ts,
           lower(trim(promotion_channel, ' ')) AS promotion_channel,
           CAST(timezone('UTC', ingested_at_utc) AS TIMESTAMP) AS ingested_at_utc
    FROM promotions
), promos_keyed AS (
    SELECT *, md5(concat_ws('||', customer_id, discount_type, strftime(promotion_start_ts, '%Y-%m-%d %H:%M:%S'))) AS promotion_identity_key FROM promos
), resolved AS (
    SELECT * FROM promos_keyed
    QUALIFY row_number() OVER (PARTITION BY customer_id, promotion_identity_key ORDER BY ingested_at_utc DESC, promotion_id DESC) = 1
), bills AS (
    SELECT trim(customer_id, ' ') AS customer_id, trim(invoice_id, ' ') AS invoice_id,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN CAST(timezone('UTC', TRY_CAST(invoice_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS invoice_ts,
           CAST(round(CASE WHEN regexp_full_match(lower(replace(regexp_replace(invoice_amount, '^\s+|\s+$', '', 'g'), ',', '')), '([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?') THEN CAST(regexp_extract(lower(replace(regexp_replace(invoice_amount, '^\s+|\s+$', '', 'g'), ',', '')), '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) * CASE regexp_extract(lower(replace(regexp_replace(invoice_amount, '^\s+|\s+$', '', 'g'), ',', '')), '(k|m|mio|million)$', 1) WHEN 'k' THEN 1000.0 WHEN '' THEN 1.0 ELSE 1000000.0 END END, 2) AS DECIMAL(18, 2)) AS invoice_amount,
           CAST(timezone('UTC', synced_at) AS TIMESTAMP) AS synced_at, CAST(timezone('UTC', ingested_at_utc) AS TIMESTAMP) AS ingested_at_utc
    FROM invoices
), current_bills AS (
    SELECT * FROM bills WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY synced_at DESC, ingested_at_utc DESC) = 1
), promo_roll AS (
    SELECT customer_id, max(promotion_start_ts) AS latest_promotion_ts, max(discount_percent) AS max_dp,
           sum(discount_percent) AS sum_dp, count(discount_percent) AS n_dp
    FROM resolved GROUP BY 1
), bill_roll AS (
    SELECT customer_id, count(*) AS n_inv, sum(invoice_amount) AS sum_amt, count(invoice_amount) AS n_amt FROM current_bills GROUP BY 1
), base AS (
    SELECT s.*, p.latest_promotion_ts, p.max_dp, p.sum_dp, p.n_dp, b.n_inv, b.sum_amt, b.n_amt
    FROM snapshot s LEFT JOIN promo_roll p USING (customer_id) LEFT JOIN bill_roll b USING (customer_id)
), states AS (
    SELECT *, CASE WHEN is_churned AND latest_promotion_ts <= churn_ts THEN 'discounted_to_churn'
                   WHEN is_churned THEN 'active_to_churn'
                   WHEN latest_promotion_ts IS NOT NULL THEN 'active_with_discount'
                   ELSE 'active_without_discount' END AS state_transition
    FROM base
), feat0 AS (
    SELECT *, coalesce(CAST(sum_dp AS DOUBLE) / n_dp, 0.0) AS avg_dp,
           CASE product_tier WHEN 'enterprise' THEN 0.72 WHEN 'pro' THEN 0.68 ELSE 0.62 END AS rate,
           CASE product_tier WHEN 'enterprise' THEN 2500.0 WHEN 'pro' THEN 1200.0 ELSE 600.0 END AS cac,
           coalesce(churn_ts, TIMESTAMP '2024-12-31 00:00:00') AS end_ts
    FROM states
), features AS (
    SELECT customer_id, product_tier, signup_ts, churn_ts, is_churned,
           CASE WHEN signup_ts IS NULL THEN 0.0 ELSE greatest(0.0, coalesce(CASE WHEN end_ts IS NULL OR signup_ts IS NULL THEN NULL WHEN day(end_ts) = day(signup_ts) OR (CAST(end_ts AS DATE) = last_day(CAST(end_ts AS DATE)) AND CAST(signup_ts AS DATE) = last_day(CAST(signup_ts AS DATE))) THEN CAST((year(end_ts) - year(signup_ts)) * 12 + month(end_ts) - month(signup_ts) AS DOUBLE) ELSE round((year(end_ts) - year(signup_ts)) * 12 + month(end_ts) - month(signup_ts) + ((day(end_ts) - day(signup_ts)) * 86400 + (epoch(end_ts) - epoch(date_trunc('day', end_ts))) - (epoch(signup_ts) - epoch(date_trunc('day', signup_ts)))) / 2678400.0, 8) END, 0.0)) END AS customer_tenure_months,
           monthly_recurring_revenue,
           coalesce(CAST(max_dp AS DOUBLE), 0.0) AS max_discount_percent,
           avg_dp AS avg_discount_percent,
           least(greatest(avg_dp / 50.0, 0.0), 1.0) AS discount_intensity_index,
           CAST(coalesce(n_inv, 0) AS BIGINT) AS invoice_count,
           coalesce(CAST(sum_amt AS DOUBLE), 0.0) AS invoice_total_amount,
           coalesce(CAST(sum_amt AS DOUBLE) / n_amt, 0.0) AS avg_invoice_amount,
           state_transition,
           CAST(rate AS DOUBLE) AS gross_margin_rate, CAST(cac AS DOUBLE) AS acquisition_cost,
           CAST(monthly_recurring_revenue AS DOUBLE) * rate * (1 - least(greatest(avg_dp / 50.0, 0.0), 1.0)) AS contributed_margin_monthly
    FROM feat0
),
bands AS (
    SELECT CASE WHEN max_discount_percent > 20 THEN 'high_discount_gt20' WHEN max_discount_percent < 5 THEN 'low_discount_lt5' ELSE 'other' END AS discount_band
    FROM features
), baseline(discount_band, baseline_share) AS (
    VALUES ('high_discount_gt20', 0.30), ('low_discount_lt5', 0.30), ('other', 0.40)
), shares AS (
    SELECT b.discount_band, CAST(b.baseline_share AS DOUBLE) AS baseline_share,
           CASE WHEN (SELECT count(*) FROM bands) > 0
                THEN (SELECT count(*) FROM bands x WHERE x.discount_band = b.discount_band) / (SELECT count(*) FROM bands) ELSE 0.0 END AS current_share
    FROM baseline b
)
SELECT discount_band, baseline_share, current_share, abs(current_share - baseline_share) AS drift_abs,
       CASE WHEN round(abs(current_share - baseline_share), 6) <= 0.2 THEN 'within_baseline' ELSE 'out_of_baseline' END AS drift_status
FROM shares
