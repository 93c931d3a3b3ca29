-- Strict-rule value of every distinct customer MRR and invoice amount text.
WITH texts AS (
    SELECT DISTINCT raw_text FROM (
        SELECT monthly_recurring_revenue AS raw_text FROM churn_records
        UNION ALL
        SELECT invoice_amount FROM invoices
    ) WHERE raw_text IS NOT NULL
), norm AS (
    SELECT raw_text, lower(replace(regexp_replace(raw_text, '^\s+|\s+$', '', 'g'), ',', '')) AS t FROM texts
)
SELECT
    raw_text,
    CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?')
         THEN CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE)
              * CASE regexp_extract(t, '(k|m|mio|million)$', 1)
                    WHEN 'k' THEN 1000.0 WHEN '' THEN 1.0 ELSE 1000000.0 END
    END AS amount,
    t <> '' AND NOT regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?') AS rejected
FROM norm
