-- Invoice months with invoices but none discounted, over the latest row of each invoice.
WITH latest AS (
    SELECT trim(invoice_id, ' ') AS invoice_id, invoice_date, discount_amount
    FROM invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(invoice_id, ' ')
        ORDER BY synced_at DESC, ingested_at_utc DESC, invoice_date DESC NULLS LAST, discount_amount DESC NULLS LAST) = 1
), months AS (
    SELECT strftime(CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
                THEN CAST(timezone('UTC', TRY_CAST(invoice_date AS TIMESTAMPTZ)) AS TIMESTAMP) END, '%Y-%m') AS invoice_month,
           coalesce(discount_amount > 0, false) AS disc
    FROM latest
)
SELECT invoice_month, count(*) AS invoices, count(*) FILTER (WHERE disc) AS discounted, count(*) FILTER (WHERE disc) = 0 AS alert
FROM months WHERE invoice_month IS NOT NULL GROUP BY 1
