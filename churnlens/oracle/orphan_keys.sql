-- Customer keys found in billing only or in the customer dimension only.
WITH billing AS (SELECT DISTINCT trim(customer_id, ' ') AS customer_id FROM invoices WHERE customer_id IS NOT NULL),
     customers AS (SELECT DISTINCT trim(customer_id, ' ') AS customer_id FROM churn_records WHERE customer_id IS NOT NULL)
SELECT customer_id, 'billing' AS side FROM billing WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT customer_id, 'customers' FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM billing)
