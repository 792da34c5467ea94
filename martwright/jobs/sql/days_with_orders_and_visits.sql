-- Days on which a user both ordered and was tracked.
SELECT user_id, order_date AS activity_date FROM raw_orders
INTERSECT
SELECT user_id, created_at::DATE FROM web_events
