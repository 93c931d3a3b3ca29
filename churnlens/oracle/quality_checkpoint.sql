-- Integrity checkpoint on bronze data: three suites and the overall verdict.
WITH cust AS (
    SELECT lower(replace(regexp_replace(monthly_recurring_revenue, '^\s+|\s+$', '', 'g'), ',', '')) AS t FROM churn_records
), cust_amt AS (
    SELECT CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?') THEN 0.0 END AS ok FROM cust
), inv AS (
    SELECT lower(replace(regexp_replace(invoice_amount, '^\s+|\s+$', '', 'g'), ',', '')) AS t, invoice_subtotal, discount_amount, invoice_total FROM invoices
), churned AS (
    SELECT customer_id, min(CAST(timezone('UTC', TRY_CAST(churn_date AS TIMESTAMPTZ)) AS TIMESTAMP)) AS churn_ts
    FROM churn_records
    WHERE regexp_full_match(churn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
      AND TRY_CAST(churn_date AS TIMESTAMPTZ) IS NOT NULL
    GROUP BY 1
), starts AS (
    SELECT customer_id, coalesce(
        CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(promotion_start_date, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(promotion_start_date, '%d/%m/%Y') END,
        CASE WHEN regexp_full_match(promotion_start_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(promotion_start_date, '%Y/%m/%d') END) AS start_ts
    FROM promotions
), suites AS (
    SELECT 'customers_mrr' AS suite, 2 AS evaluated_expectations,
           CAST((count(*) FILTER (WHERE ok IS NULL) > 0) AS INTEGER) AS failed_expectations FROM cust_amt
    UNION ALL
    SELECT 'promotion_churn_ordering', 1, CAST((count(*) FILTER (WHERE s.start_ts > c.churn_ts) > 0) AS INTEGER)
    FROM starts s JOIN churned c USING (customer_id)
    UNION ALL
    SELECT 'billing_invoice_math', 3,
           CAST((count(*) FILTER (WHERE NOT regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?') OR t IS NULL) > 0) AS INTEGER)
           + CAST((count(*) FILTER (WHERE invoice_subtotal IS NULL OR discount_amount IS NULL OR invoice_total IS NULL
                                    OR round(invoice_subtotal - discount_amount, 2) <> round(invoice_total, 2)) > 0) AS INTEGER)
    FROM inv
), typed AS (
    SELECT suite, CAST(evaluated_expectations AS INTEGER) AS evaluated_expectations, CAST(failed_expectations AS INTEGER) AS failed_expectations,
           failed_expectations = 0 AS success, false AS skipped
    FROM suites
)
SELECT * FROM typed
UNION ALL
SELECT 'checkpoint', CAST(sum(evaluated_expectations) AS INTEGER), CAST(sum(failed_expectations) AS INTEGER), bool_and(success), false FROM typed
