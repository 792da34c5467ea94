-- Runs that are invalid or overlap the next.
SELECT
    run_id, run_start, run_end,
    lead(run_start) OVER (ORDER BY run_start, run_end NULLS LAST, run_id) AS next_run_start
FROM run_log_header
QUALIFY run_end IS NULL OR run_start > run_end OR run_end > next_run_start
