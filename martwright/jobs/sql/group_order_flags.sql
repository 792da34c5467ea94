-- Orders per user and year; the least status stands for the group.
SELECT
    user_id, year(order_date)::INTEGER AS order_year, count(*) AS n_orders,
    bool_or(status = 'returned') AS any_returned, min(status) AS some_status
FROM raw_orders
GROUP BY 1, 2
