-- Monitors with incidents on at least 3 days within 7 days.
WITH ids AS (
    SELECT id, any_value(monitor_key) AS monitor_key, any_value(created_at) AS created_at FROM incidents WHERE id IS NOT NULL GROUP BY id
), days AS (
    SELECT DISTINCT monitor_key, CAST(timezone('UTC', created_at) AS DATE) AS day FROM ids
), windowed AS (
    SELECT monitor_key, day,
           count(*) OVER (PARTITION BY monitor_key ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS in_window
    FROM days
)
SELECT monitor_key, min(day) FILTER (WHERE in_window >= 3) AS first_flagged_day, max(in_window) AS max_days_in_window, count(*) AS incident_days
FROM windowed GROUP BY 1
HAVING min(day) FILTER (WHERE in_window >= 3) IS NOT NULL
