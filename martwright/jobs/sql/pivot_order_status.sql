-- Each user's orders by status.
SELECT
    user_id,
    count(*) FILTER (status = 'placed') AS placed_orders,
    count(*) FILTER (status = 'shipped') AS shipped_orders,
    count(*) FILTER (status = 'completed') AS completed_orders,
    count(*) FILTER (status = 'return_pending') AS return_pending_orders,
    count(*) FILTER (status = 'returned') AS returned_orders
FROM raw_orders
GROUP BY user_id
