-- Unlisted order statuses.
SELECT status AS value_field, count(*) AS n_rows
FROM raw_orders
WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY status
