-- Latest synced version of each invoice.
WITH rows AS (
    SELECT *, lower(replace(regexp_replace(invoice_amount, '^\s+|\s+$', '', 'g'), ',', '')) AS t FROM invoices
), conformed AS (
SELECT
    trim(customer_id, ' ') AS customer_id,
    trim(invoice_id, ' ') AS invoice_id,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
         THEN CAST(timezone('UTC', TRY_CAST(invoice_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS invoice_ts,
    CAST(round(CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?')
         THEN CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE)
              * CASE regexp_extract(t, '(k|m|mio|million)$', 1) WHEN 'k' THEN 1000.0 WHEN '' THEN 1.0 ELSE 1000000.0 END
    END, 2) AS DECIMAL(18, 2)) AS invoice_amount,
    upper(trim(currency, ' ')) AS currency,
    lower(payment_status) AS payment_status,
    CAST(timezone('UTC', synced_at) AS TIMESTAMP) AS synced_at,
    ingestion_run_id,
    CAST(timezone('UTC', ingested_at_utc) AS TIMESTAMP) AS ingested_at_utc
FROM rows
)
SELECT * FROM conformed WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY synced_at DESC, ingested_at_utc DESC, customer_id DESC NULLS LAST, invoice_ts DESC NULLS LAST, invoice_amount DESC NULLS LAST, currency DESC NULLS LAST, payment_status DESC NULLS LAST) = 1
