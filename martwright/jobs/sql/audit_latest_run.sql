-- The run of each invocation.
WITH invocations AS (
    SELECT
        invoke_id,
        restart_id,
        (SELECT max(run_id) FROM run_log_header h WHERE h.invoke_id = c.invoke_id) AS latest_run_id
    FROM hook_calls c
)
SELECT *, coalesce(restart_id, latest_run_id) AS run_id, count(*) AS n_calls
FROM invocations
GROUP BY ALL
