-- Tables without a row from the last day.
WITH latest (table_name, most_recent) AS (
    SELECT 'web_events', max(received_at) FROM web_events
    UNION ALL
    SELECT 'order_changes', max(changed_at) FROM order_changes
    UNION ALL
    SELECT 'customer_profiles', max(created_at) FROM customer_profiles
    UNION ALL
    SELECT 'run_log_header', max(run_start) FROM run_log_header
)
SELECT *, TIMESTAMP '2024-07-28' AS threshold FROM latest WHERE most_recent < threshold
