-- The attempts after all calls.
WITH headers AS (
    SELECT * FROM run_log_header
    UNION ALL
    SELECT
        (SELECT coalesce(max(run_id), 0) FROM run_log_header)
        + row_number() OVER (ORDER BY call_id),
        invoke_id, user_id, called_at, NULL, 'started', metadata
    FROM hook_calls c
    WHERE hook = 'run_start'
        AND NOT EXISTS (SELECT 1 FROM run_log_header h WHERE h.run_id = c.restart_id)
),
calls AS (
    SELECT
        *,
        coalesce(
            restart_id, (SELECT max(run_id) FROM headers h WHERE h.invoke_id = c.invoke_id)
        ) AS run_id
    FROM hook_calls c
    WHERE hook IN ('entry', 'exit', 'result')
),
stored_versions AS (
    SELECT run_id, step_id, max(version_id) AS greatest FROM run_log_details GROUP BY ALL
),
versioned AS (
    SELECT
        c.*,
        coalesce(s.greatest, 0) + count(*) FILTER (hook = 'entry') OVER (
            PARTITION BY c.run_id, c.step_id ORDER BY call_id
        ) AS version_id
    FROM calls c
    LEFT JOIN stored_versions s ON s.run_id = c.run_id AND s.step_id = c.step_id
    WHERE c.run_id IS NOT NULL AND c.step_id IS NOT NULL
),
attempts AS (
    SELECT * FROM run_log_details
    UNION ALL
    SELECT run_id, step_id, version_id::INTEGER, called_at, NULL, 'entry', ''
    FROM versioned
    WHERE hook = 'entry'
),
last_calls AS (
    SELECT * FROM versioned
    QUALIFY call_id = max(call_id) OVER (PARTITION BY run_id, step_id, version_id)
),
last_results AS (
    SELECT * FROM versioned
    WHERE hook = 'result'
    QUALIFY call_id = max(call_id) OVER (PARTITION BY run_id, step_id, version_id)
)
SELECT
    run_id, step_id, a.version_id,
    CASE r.hook WHEN 'result' THEN r.step_start ELSE a.step_start END AS step_start,
    CASE c.hook WHEN 'exit' THEN c.called_at WHEN 'result' THEN c.step_end ELSE a.step_end END
        AS step_end,
    CASE c.hook WHEN 'exit' THEN 'end' WHEN 'result' THEN c.status ELSE a.status END AS status,
    CASE c.hook WHEN 'exit' THEN '' WHEN 'result' THEN c.metadata ELSE a.step_metadata END
        AS step_metadata
FROM attempts a
LEFT JOIN last_calls c USING (run_id, step_id, version_id)
LEFT JOIN last_results r USING (run_id, step_id, version_id)
