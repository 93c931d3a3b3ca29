-- Healthy layers, degraded layers and critical incidents.
WITH latest AS (
    SELECT monitor_key, arg_max(status, (observed_at, seq)) AS status FROM monitor_metrics WHERE status IS NOT NULL GROUP BY 1
), mons AS (
    SELECT split_part(monitor_key, '.', 1) || '.' || split_part(monitor_key, '.', 2) AS layer_id,
           bool_or(lower(status) = 'alert') AS any_alert, bool_or(lower(status) = 'warn') AS any_warn
    FROM latest GROUP BY 1
), cur AS (
    SELECT * FROM incidents WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), inc AS (
    SELECT split_part(table_name, '.', 1) || '.' || split_part(table_name, '.', 2) AS layer_id, count(*) AS open_incidents,
           count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents
    FROM cur WHERE status <> 'RESOLVED' GROUP BY 1
), health AS (
    SELECT m.layer_id, coalesce(i.open_incidents, 0) AS open_incidents, coalesce(i.critical_incidents, 0) AS critical_incidents,
           CASE WHEN coalesce(i.critical_incidents, 0) > 0 THEN 'critical' WHEN m.any_alert THEN 'degraded' WHEN m.any_warn THEN 'check_failed' ELSE 'healthy' END AS status
    FROM mons m LEFT JOIN inc i USING (layer_id)
)
SELECT count(*) FILTER (WHERE status = 'healthy') AS healthy_layers, count(*) FILTER (WHERE status IN ('degraded', 'critical')) AS degraded_layers,
       CAST(coalesce(sum(critical_incidents), 0) AS BIGINT) AS critical_incidents
FROM health
