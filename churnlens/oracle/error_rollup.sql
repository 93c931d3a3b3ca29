-- Errors per pipeline and run date, their types and whether to escalate.
SELECT dag_id, substr(execution_date, 1, 10) AS run_date, count(*) AS error_count,
       coalesce(list_sort(list(lower(error_type)) FILTER (WHERE error_type IS NOT NULL)), []) AS error_types,
       coalesce(bool_or(lower(error_type) IN ('retry_exhausted', 'timeout', 'critical')), false) AS escalate
FROM pipeline_errors
GROUP BY 1, 2
