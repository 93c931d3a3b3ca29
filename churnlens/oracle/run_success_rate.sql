-- Daily and rolling 30-day success rates per pipeline, with recovery times.
WITH runs AS (
    SELECT * FROM (SELECT DISTINCT ON (dag_id, run_id) * FROM dag_runs) WHERE state IN ('success', 'failed', 'upstream_failed')
), with_next AS (
    SELECT r.*, (
        SELECT s.end_date FROM runs s
        WHERE s.dag_id = r.dag_id AND s.state = 'success' AND (s.start_date > r.start_date OR (s.start_date = r.start_date AND s.run_id > r.run_id))
        ORDER BY s.start_date, s.run_id LIMIT 1
    ) AS next_ok_end
    FROM runs r
), daily AS (
    SELECT dag_id, CAST(timezone('UTC', start_date) AS DATE) AS run_day, count(*) AS finished,
           count(*) FILTER (WHERE state = 'success') AS succeeded,
           max(CASE WHEN state <> 'success' THEN (epoch_us(next_ok_end) - epoch_us(end_date)) / 60000000.0 END) AS max_recovery_minutes,
           count(*) FILTER (WHERE state <> 'success') AS failures,
           count(*) FILTER (WHERE state <> 'success' AND (epoch_us(next_ok_end) - epoch_us(end_date)) / 60000000.0 <= 5) AS recovered
    FROM with_next GROUP BY 1, 2
), rolled AS (
    SELECT *, sum(finished) OVER w AS rf, sum(succeeded) OVER w AS rs FROM daily
    WINDOW w AS (PARTITION BY dag_id ORDER BY run_day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
)
SELECT dag_id, run_day, finished, succeeded, succeeded / finished AS daily_rate, rs / rf AS rolling_rate, rs / rf >= 0.995 AS meets_target,
       max_recovery_minutes, recovered = failures AS recovery_ok
FROM rolled
