-- The headers after their runs' last ends.
WITH calls AS (
    SELECT
        *,
        coalesce(
            restart_id, (SELECT max(run_id) FROM run_log_header h WHERE h.invoke_id = c.invoke_id)
        ) AS run_id
    FROM hook_calls c
    WHERE hook IN ('run_end')
),
closings AS (
    SELECT * FROM calls QUALIFY call_id = max(call_id) OVER (PARTITION BY run_id)
),
failed AS (
    SELECT invoke_id FROM hook_calls WHERE hook = 'result' AND status IS DISTINCT FROM 'success'
)
SELECT * FROM run_log_header ANTI JOIN closings USING (run_id)
UNION ALL
SELECT
    run_id, h.invoke_id, h.user_id, h.run_start, c.called_at,
    CASE WHEN c.invoke_id IN (SELECT invoke_id FROM failed) THEN 'fail' ELSE 'success' END,
    c.metadata
FROM run_log_header h
JOIN closings c USING (run_id)
