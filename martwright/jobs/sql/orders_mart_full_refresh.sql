-- The orders mart of the later data, numbered anew.
WITH saved AS (
    SELECT * FROM order_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
),
later_orders AS (
    SELECT id, user_id, order_date, status FROM saved
    UNION ALL
    SELECT id, user_id, order_date, status FROM raw_orders ANTI JOIN saved USING (id)
),
later_payments AS (
    SELECT order_id, payment_method, amount FROM raw_payments
    UNION ALL
    SELECT order_id, payment_method, amount FROM payment_batches
),
later_paid AS (
    SELECT
        order_id,
        (sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END) * 0.01)
            ::DECIMAL(28, 2) AS credit_card_amount,
        (sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END) * 0.01)
            ::DECIMAL(28, 2) AS coupon_amount,
        (sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END) * 0.01)
            ::DECIMAL(28, 2) AS bank_transfer_amount,
        (sum(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END) * 0.01)
            ::DECIMAL(28, 2) AS gift_card_amount,
        (sum(amount) * 0.01)::DECIMAL(28, 2) AS amount
    FROM later_payments
    GROUP BY order_id
),
later_model AS (
    SELECT o.id AS order_id, user_id AS customer_id, order_date, status, p.* EXCLUDE (order_id)
    FROM later_orders o
    LEFT JOIN later_paid p ON p.order_id = o.id
)
SELECT *, row_number() OVER (ORDER BY order_id) AS id FROM later_model
