-- All rows ever inserted, numbered in turn; of each payment id, those of its last load survive.
WITH loaded AS (
    SELECT id AS payment_id, order_id, payment_method, amount::BIGINT AS amount, NULL AS batch_no
    FROM raw_payments
    UNION ALL
    SELECT id, order_id, payment_method, amount, batch_no FROM payment_batches
)
SELECT
    payment_id, order_id, payment_method, amount,
    row_number() OVER (
        ORDER BY batch_no NULLS FIRST, payment_id, order_id, payment_method, amount
    ) AS id
FROM loaded
QUALIFY payment_id IS NULL
    OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY payment_id)
