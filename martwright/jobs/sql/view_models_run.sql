-- Each returned order with its earlier and later payments.
WITH payments AS (
    SELECT id, order_id, payment_method, amount FROM raw_payments
    UNION ALL
    SELECT id, order_id, payment_method, amount FROM payment_batches
)
SELECT
    o.id AS order_id, user_id AS customer_id, order_date, status,
    p.id AS payment_id, payment_method, (amount * 0.01)::DECIMAL(28, 2) AS amount
FROM raw_orders o
LEFT JOIN payments p ON p.order_id = o.id
WHERE status IN ('return_pending', 'returned')
