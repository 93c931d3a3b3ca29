-- Points whose absolute z-score against their monitor's whole series reaches 2.5.
WITH pts AS (
    SELECT monitor_key, observed_at, arg_min(value, seq) AS value
    FROM monitor_metrics WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY monitor_key ORDER BY observed_at) - 1 AS position,
           count(*) OVER (PARTITION BY monitor_key) AS n, avg(value) OVER (PARTITION BY monitor_key) AS mu,
           stddev_pop(value) OVER (PARTITION BY monitor_key) AS sigma
    FROM pts
)
SELECT monitor_key, CAST(position AS BIGINT) AS position, CAST(timezone('UTC', observed_at) AS TIMESTAMP) AS observed_at, value,
       abs((value - mu) / sigma) AS z_score
FROM ranked WHERE n >= 3 AND sigma > 0 AND abs((value - mu) / sigma) >= 2.5
