-- The orders followed by the whole order log.
SELECT id, user_id, order_date, status FROM raw_orders
UNION ALL
SELECT id, user_id, order_date, status FROM order_changes
