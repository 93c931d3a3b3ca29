-- Lenient-rule value of every distinct money text, null included.
WITH texts AS (
    SELECT DISTINCT raw_text FROM (
        SELECT monthly_recurring_revenue AS raw_text FROM churn_records
        UNION ALL
        SELECT invoice_amount FROM invoices
    )
), norm AS (
    SELECT raw_text,
           replace(replace(regexp_replace(upper(raw_text), '[,\s]', '', 'g'), 'MIO', 'M'), 'MN', 'M') AS t
    FROM texts
), parts AS (
    SELECT raw_text,
           CASE WHEN right(t, 1) IN ('K', 'M') THEN left(t, length(t) - 1) ELSE t END AS body,
           CASE right(t, 1) WHEN 'K' THEN 1000.0 WHEN 'M' THEN 1000000.0 ELSE 1.0 END AS mult
    FROM norm
)
SELECT
    raw_text,
    CASE WHEN raw_text IS NULL THEN 0.0
         WHEN regexp_full_match(body, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(body AS DOUBLE) * mult
    END AS amount,
    CASE WHEN raw_text IS NULL THEN false
         ELSE NOT coalesce(regexp_full_match(body, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
    END AS rejected
FROM parts
