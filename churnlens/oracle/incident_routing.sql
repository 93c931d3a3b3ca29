-- Channel, paging and escalation of every unresolved incident as of 2025-01-01.
WITH cur AS (
    SELECT * FROM incidents WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), open AS (
    SELECT id, layer, coalesce(upper(severity), 'MEDIUM') AS severity,
           CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(created_at)) / 60000000.0) AS BIGINT) AS age_minutes
    FROM cur WHERE status <> 'RESOLVED'
)
SELECT id, layer, severity, CASE WHEN severity = 'CRITICAL' THEN 'critical' ELSE 'alerts' END AS channel, severity = 'CRITICAL' AS page, age_minutes,
       coalesce(age_minutes >= CASE
           WHEN layer = 'bronze' AND severity IN ('HIGH', 'CRITICAL') THEN 15 WHEN layer = 'bronze' AND severity = 'MEDIUM' THEN 60
           WHEN layer = 'silver' AND severity IN ('HIGH', 'CRITICAL') THEN 60 WHEN layer = 'silver' AND severity = 'MEDIUM' THEN 120
           WHEN layer = 'gold' AND severity IN ('HIGH', 'CRITICAL') THEN 30 WHEN layer = 'gold' AND severity = 'MEDIUM' THEN 120 END, false) AS escalate
FROM open
