-- The payments with a key over all columns; concat writes null as empty text.
SELECT md5(concat(id, '-', order_id, '-', payment_method, '-', amount)) AS payment_key, *
FROM raw_payments
