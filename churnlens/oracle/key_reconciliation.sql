-- Distinct customer keys of billing and of the customer dimension, and their orphans.
WITH src AS (SELECT DISTINCT trim(customer_id, ' ') AS k FROM invoices WHERE customer_id IS NOT NULL),
     tgt AS (SELECT DISTINCT trim(customer_id, ' ') AS k FROM churn_records WHERE trim(customer_id, ' ') IS NOT NULL),
     pairs AS (SELECT src.k IS NOT NULL AS s, tgt.k IS NOT NULL AS t FROM src FULL OUTER JOIN tgt ON src.k = tgt.k),
     agg AS (SELECT count(*) FILTER (WHERE s) AS source_keys, count(*) FILTER (WHERE t) AS target_keys,
                    count(*) FILTER (WHERE s AND t) AS matched_keys, count(*) FILTER (WHERE s AND NOT t) AS source_orphans,
                    count(*) FILTER (WHERE t AND NOT s) AS target_orphans FROM pairs)
SELECT *, CASE WHEN source_keys > 0 THEN source_orphans / source_keys ELSE 0.0 END AS orphan_share,
       CASE WHEN source_keys > 0 THEN source_orphans / source_keys ELSE 0.0 END > 0.01 AS failed
FROM agg
