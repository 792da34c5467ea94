-- Payment totals after a merge on order and method.
WITH later_payments AS (
    SELECT order_id, payment_method, amount FROM raw_payments
    UNION ALL
    SELECT order_id, payment_method, amount FROM payment_batches
),
earlier AS (
    SELECT order_id, payment_method, count(*) AS n_payments, sum(amount)::BIGINT AS amount
    FROM raw_payments
    GROUP BY order_id, payment_method
),
later AS (
    SELECT order_id, payment_method, count(*) AS n_payments, sum(amount)::BIGINT AS amount
    FROM later_payments
    GROUP BY order_id, payment_method
),
updated AS (
    SELECT s.*
    FROM later s
    JOIN earlier t ON t.order_id = s.order_id AND t.payment_method = s.payment_method
    WHERE t.n_payments <> s.n_payments
        OR t.amount <> s.amount
)
SELECT * FROM updated
UNION ALL
SELECT * FROM earlier ANTI JOIN updated USING (order_id, payment_method)
UNION ALL
SELECT * FROM later ANTI JOIN earlier USING (order_id, payment_method)
