-- All payments, with 64-bit amounts.
SELECT id, order_id, payment_method, amount::BIGINT AS amount FROM raw_payments
UNION ALL
SELECT id, order_id, payment_method, amount FROM payment_batches
