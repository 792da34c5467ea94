-- Payments for unknown orders.
SELECT p.id AS payment_id, order_id
FROM raw_payments p
ANTI JOIN raw_orders o ON o.id = p.order_id
WHERE order_id IS NOT NULL
