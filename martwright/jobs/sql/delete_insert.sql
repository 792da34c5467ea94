-- Each payment id with the rows of the last batch that has it.
SELECT id, order_id, payment_method, amount::BIGINT AS amount
FROM raw_payments ANTI JOIN payment_batches USING (id)
UNION ALL
SELECT id, order_id, payment_method, amount
FROM payment_batches
QUALIFY id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY id)
