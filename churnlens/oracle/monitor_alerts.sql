-- Row counts far below the mean of the 14 days before, and data older than its table's limit, by severity of the table.
WITH points AS (
    SELECT monitor_key, CAST(timezone('UTC', observed_at) AS TIMESTAMP) AS observed_at, value,
           split_part(monitor_key, '.', 2) || '.' || split_part(monitor_key, '.', 3) AS tbl, split_part(monitor_key, '.', 4) AS metric
    FROM monitor_metrics WHERE value IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY monitor_key, observed_at ORDER BY seq DESC) = 1
), graded AS (
    SELECT *, CASE WHEN tbl IN ('bronze.churn', 'bronze.billing', 'gold.customer_ltv') THEN 'high'
                   WHEN tbl IN ('silver.customers', 'gold.survival_cohort_summary') THEN 'medium' ELSE 'low' END AS severity,
           avg(value) OVER before AS mean, count(*) OVER before AS n
    FROM points
    WINDOW before AS (PARTITION BY monitor_key ORDER BY observed_at RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
), measured AS (
    SELECT *, mean AS expected, 1 - value / mean AS deviation FROM graded WHERE metric = 'row_count' AND n >= 10 AND mean > 0
    UNION ALL
    SELECT *, CASE WHEN tbl = 'bronze.billing' THEN 90.0 WHEN tbl LIKE 'bronze.%' THEN 60.0 WHEN tbl LIKE 'silver.%' THEN 120.0 ELSE 180.0 END AS expected,
           value - expected FROM graded WHERE metric = 'freshness_minutes'
), limits(metric, severity, threshold, minutes) AS (
    VALUES ('row_count', 'high', 0.2, 30), ('row_count', 'medium', 0.3, 60), ('row_count', 'low', 0.5, 120),
           ('freshness_minutes', 'high', 30, 15), ('freshness_minutes', 'medium', 120, 60), ('freshness_minutes', 'low', 240, 120)
)
SELECT monitor_key, observed_at, severity, value, expected, deviation, minutes AS escalate_after_minutes
FROM measured JOIN limits USING (metric, severity) WHERE deviation > threshold
