-- Totals per triage outcome over open incidents, skipped rows and all processed.
WITH cur AS (
    SELECT * FROM incidents WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), open AS (
    SELECT CASE WHEN NOT coalesce(upper(trim(type)) IN ('VOLUME', 'FRESHNESS', 'SCHEMA'), false) THEN 'unsupported'
                WHEN upper(trim(severity)) = 'LOW' THEN 'auto_resolved'
                WHEN upper(trim(severity)) IN ('HIGH', 'CRITICAL') THEN 'escalated'
                ELSE 'recommended' END AS outcome
    FROM cur WHERE status IN ('OPEN', 'ACKNOWLEDGED')
), counted AS (
    SELECT outcome, count(*) AS n FROM open GROUP BY 1
    UNION ALL
    SELECT 'skipped', count(*) FROM incidents WHERE id IS NULL
), names(outcome) AS (
    VALUES ('auto_resolved'), ('escalated'), ('recommended'), ('unsupported'), ('skipped')
)
SELECT names.outcome, CAST(coalesce(sum(n), 0) AS BIGINT) AS incident_count FROM names LEFT JOIN counted USING (outcome) GROUP BY 1
UNION ALL
SELECT 'processed', CAST(sum(n) AS BIGINT) FROM counted
