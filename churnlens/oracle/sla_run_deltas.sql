-- Latest run per pipeline and the changes from the previous run.
WITH parsed AS (
    SELECT seq, TRY_CAST(line AS JSON) AS j FROM sla_history_lines
), hist AS (
    SELECT seq,
           CASE WHEN json_type(j, '$.pipeline') = 'VARCHAR' THEN json_extract_string(j, '$.pipeline') END AS pipeline,
           CASE WHEN json_type(j, '$.generated_at') = 'VARCHAR' THEN json_extract_string(j, '$.generated_at') END AS generated_at,
           CASE WHEN json_type(j, '$.layer') = 'VARCHAR' THEN json_extract_string(j, '$.layer') END AS layer,
           CASE WHEN json_type(j, '$.metric') = 'VARCHAR' THEN json_extract_string(j, '$.metric') END AS metric,
           CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
           CASE WHEN json_type(j, '$.overall_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.overall_score') AS DOUBLE) END AS overall_score,
           CASE WHEN json_type(j, '$.grade') = 'VARCHAR' THEN json_extract_string(j, '$.grade') END AS grade,
           CASE WHEN json_type(j, '$.source_layer') = 'VARCHAR' THEN json_extract_string(j, '$.source_layer') END AS source_layer,
           CASE WHEN json_type(j, '$.alert_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.alert_count') AS INTEGER) END AS alert_count,
           CASE WHEN json_type(j, '$.warning_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.warning_count') AS INTEGER) END AS warning_count,
           CASE WHEN json_type(j, '$.breach_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.breach_count') AS INTEGER) END AS breach_count,
           CASE WHEN json_type(j, '$.contract_valid') = 'BOOLEAN' THEN CAST(json_extract(j, '$.contract_valid') AS BOOLEAN) END AS contract_valid
    FROM parsed WHERE json_type(j) = 'OBJECT'
), runs AS (
    SELECT pipeline, generated_at,
           coalesce(arg_max(overall_score, seq) FILTER (WHERE overall_score IS NOT NULL), 0.0) AS overall_score,
           coalesce(arg_max(grade, seq) FILTER (WHERE grade IS NOT NULL), 'N/A') AS grade,
           coalesce(arg_max(source_layer, seq) FILTER (WHERE source_layer IS NOT NULL), 'unknown') AS source_layer,
           coalesce(arg_max(contract_valid, seq) FILTER (WHERE contract_valid IS NOT NULL), true) AS contract_valid,
           coalesce(max(alert_count), 0) AS alert_count, coalesce(max(warning_count), 0) AS warning_count,
           coalesce(max(breach_count), 0) AS breach_count, count(*) AS history_rows
    FROM hist WHERE generated_at IS NOT NULL AND generated_at <> '' GROUP BY 1, 2
), ranked AS (
    SELECT *, TRY_CAST(generated_at AS TIMESTAMPTZ) AS ts,
           row_number() OVER (PARTITION BY pipeline ORDER BY TRY_CAST(generated_at AS TIMESTAMPTZ) DESC NULLS LAST, generated_at DESC) AS rk
    FROM runs
)
SELECT l.pipeline, l.generated_at AS latest_generated_at, (SELECT count(*) FROM runs r WHERE r.pipeline = l.pipeline) AS run_count,
       (SELECT sum(history_rows) FROM runs r WHERE r.pipeline = l.pipeline) AS history_rows,
       greatest(0.0, (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(l.ts)) / 3600000000.0) AS hours_since_latest,
       round(l.overall_score - p.overall_score, 1) AS score_delta, CAST(l.breach_count - p.breach_count AS INTEGER) AS breach_delta
FROM ranked l LEFT JOIN ranked p ON p.pipeline = l.pipeline AND p.rk = 2
WHERE l.rk = 1
