-- The headers, with one more for each new run.
SELECT * FROM run_log_header
UNION ALL
SELECT
    (SELECT coalesce(max(run_id), 0) FROM run_log_header) + row_number() OVER (ORDER BY call_id),
    invoke_id, user_id, called_at, NULL, 'started', metadata
FROM hook_calls c
WHERE hook = 'run_start'
    AND NOT EXISTS (SELECT 1 FROM run_log_header h WHERE h.run_id = c.restart_id)
