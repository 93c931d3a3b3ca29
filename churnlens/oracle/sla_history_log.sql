-- History lines that are JSON objects, fields read by name.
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
)
SELECT * FROM hist
