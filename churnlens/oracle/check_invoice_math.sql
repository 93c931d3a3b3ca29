-- Bronze invoices whose subtotal minus discount differs from the total at two places.
SELECT invoice_id, CAST(timezone('UTC', synced_at) AS TIMESTAMP) AS synced_at, invoice_subtotal, discount_amount, invoice_total
FROM invoices
WHERE invoice_subtotal IS NULL OR discount_amount IS NULL OR invoice_total IS NULL
   OR round(invoice_subtotal - discount_amount, 2) <> round(invoice_total, 2)
