-- Each order with its amounts by payment method.
WITH paid AS (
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
    FROM raw_payments
    GROUP BY order_id
),
order_model AS (
    SELECT o.id AS order_id, user_id AS customer_id, order_date, status, p.* EXCLUDE (order_id)
    FROM raw_orders o
    LEFT JOIN paid p ON p.order_id = o.id
)
SELECT *, row_number() OVER (ORDER BY order_id) AS id FROM order_model
