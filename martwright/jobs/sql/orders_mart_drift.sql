-- Orders whose earlier and later rows differ only by nulls.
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
),
saved AS (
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
SELECT
    order_id,
    concat_ws(
        ',',
        CASE WHEN t.customer_id IS DISTINCT FROM s.customer_id
            THEN 'customer_id' END,
        CASE WHEN t.order_date IS DISTINCT FROM s.order_date
            THEN 'order_date' END,
        CASE WHEN t.status IS DISTINCT FROM s.status
            THEN 'status' END,
        CASE WHEN t.credit_card_amount IS DISTINCT FROM s.credit_card_amount
            THEN 'credit_card_amount' END,
        CASE WHEN t.coupon_amount IS DISTINCT FROM s.coupon_amount
            THEN 'coupon_amount' END,
        CASE WHEN t.bank_transfer_amount IS DISTINCT FROM s.bank_transfer_amount
            THEN 'bank_transfer_amount' END,
        CASE WHEN t.gift_card_amount IS DISTINCT FROM s.gift_card_amount
            THEN 'gift_card_amount' END,
        CASE WHEN t.amount IS DISTINCT FROM s.amount
            THEN 'amount' END
    ) AS stale_columns
FROM order_model t
JOIN later_model s USING (order_id)
WHERE stale_columns <> '' AND (
    t.customer_id <> s.customer_id
    OR t.order_date <> s.order_date
    OR t.status <> s.status
    OR t.credit_card_amount <> s.credit_card_amount
    OR t.coupon_amount <> s.coupon_amount
    OR t.bank_transfer_amount <> s.bank_transfer_amount
    OR t.gift_card_amount <> s.gift_card_amount
    OR t.amount <> s.amount
) IS NOT TRUE
