-- Activity spells per customer from current invoices, flagged when a gap over 30 days follows.
WITH bills AS (
    SELECT trim(customer_id, ' ') AS customer_id, trim(invoice_id, ' ') AS invoice_id,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
                THEN CAST(timezone('UTC', TRY_CAST(invoice_date AS TIMESTAMPTZ)) AS TIMESTAMP) END AS invoice_ts,
           synced_at, ingested_at_utc
    FROM invoices
), cur AS (
    SELECT * FROM bills WHERE invoice_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY synced_at DESC, ingested_at_utc DESC) = 1
), days AS (
    SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM cur WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN lag(day) OVER (PARTITION BY customer_id ORDER BY day) IS NULL OR day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) > 30 THEN 1 ELSE 0 END AS new_spell
    FROM days
), numbered AS (
    SELECT *, sum(new_spell) OVER (PARTITION BY customer_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM flagged
), spells AS (
    SELECT customer_id, spell, min(day) AS spell_start, max(day) AS spell_end, count(*) AS active_days FROM numbered GROUP BY 1, 2
)
SELECT customer_id, spell_start, spell_end, active_days,
       coalesce(lead(spell_start) OVER (PARTITION BY customer_id ORDER BY spell), DATE '2024-12-31') - spell_end > 30 AS hard_churn
FROM spells
