-- Every order's state on every day of the log, counted by status.
WITH days AS (
    SELECT unnest(generate_series(
        min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY
    ))::DATE AS date_day
    FROM order_changes
),
known AS (
    SELECT date_day, id, NULL::BIGINT AS change_id, status FROM days, raw_orders
    UNION ALL
    SELECT date_day, id, change_id, status
    FROM days JOIN order_changes ON changed_at::DATE <= date_day AND id IS NOT NULL
),
states AS (
    FROM known
    QUALIFY row_number() OVER (PARTITION BY date_day, id ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT
    date_day,
    count(*) FILTER (status = 'placed') AS n_placed,
    count(*) FILTER (status = 'shipped') AS n_shipped,
    count(*) FILTER (status = 'completed') AS n_completed,
    count(*) FILTER (status = 'return_pending') AS n_return_pending,
    count(*) FILTER (status = 'returned') AS n_returned,
    count(id) - n_placed - n_shipped - n_completed - n_return_pending - n_returned AS n_other
FROM days LEFT JOIN states USING (date_day)
GROUP BY date_day
