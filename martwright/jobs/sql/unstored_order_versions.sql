-- Order versions that only the order log has.
SELECT id, user_id, order_date, status FROM order_changes
EXCEPT
SELECT id, user_id, order_date, status FROM raw_orders
