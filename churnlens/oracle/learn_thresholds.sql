-- Thresholds per monitor from its points in the 30 days before 2025-01-01.
WITH pts AS (
    SELECT monitor_key, observed_at, arg_min(value, seq) AS value
    FROM monitor_metrics
    WHERE observed_at >= TIMESTAMPTZ '2024-12-02 00:00:00+00' AND observed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY 1, 2
), stats AS (
    SELECT monitor_key, count(*) AS sample_size, avg(value) AS mean_value, stddev_pop(value) AS std_value FROM pts GROUP BY 1
)
SELECT monitor_key, sample_size, mean_value, std_value, greatest(0.0, mean_value - 2.5 * std_value) AS lower_threshold,
       mean_value + 2.5 * std_value AS upper_threshold
FROM stats WHERE sample_size >= 10
