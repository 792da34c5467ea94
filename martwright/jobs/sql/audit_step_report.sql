-- Attempts and running time per step and month.
WITH attempts AS (
    SELECT DISTINCT
        d.*,
        date_trunc('month', run_start)::DATE AS run_month,
        date_diff(
            'millisecond',
            date_trunc('millisecond', step_start),
            date_trunc('millisecond', step_end)
        ) AS ms
    FROM run_log_details d
    JOIN run_log_header h ON h.run_id = d.run_id
)
SELECT
    run_month,
    step_id,
    count(*) AS n_attempts,
    count(DISTINCT run_id) AS n_runs,
    count(DISTINCT run_id) FILTER (version_id > 1) AS n_retried_runs,
    n_runs - count(DISTINCT run_id) FILTER (status = 'success') AS n_unsuccessful_runs,
    count(*) FILTER (step_end IS NULL) AS n_unended,
    sum(ms)::BIGINT AS total_ms,
    max(ms) AS max_ms
FROM attempts
GROUP BY run_month, step_id
