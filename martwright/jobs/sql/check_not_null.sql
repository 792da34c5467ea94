-- Purchases without an order.
SELECT event_id, user_id, created_at
FROM web_events
WHERE event = 'purchase' AND order_id IS NULL
