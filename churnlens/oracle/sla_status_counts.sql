-- History rows per layer and status, for lines that are JSON objects.
WITH parsed AS (
    SELECT TRY_CAST(line AS JSON) AS j FROM sla_history_lines
)
SELECT CASE WHEN json_type(j, '$.layer') = 'VARCHAR' THEN json_extract_string(j, '$.layer') END AS layer,
       CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
       count(*) AS row_count
FROM parsed WHERE json_type(j) = 'OBJECT'
GROUP BY 1, 2
