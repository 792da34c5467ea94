-- Each order's amounts by listed method, and their sum.
SELECT
    o.id AS order_id,
    (sum(CASE WHEN payment_method = 'credit_card' THEN amount END) * 0.01)
        ::DECIMAL(28, 2) AS credit_card_amount,
    (sum(CASE WHEN payment_method = 'coupon' THEN amount END) * 0.01)
        ::DECIMAL(28, 2) AS coupon_amount,
    (sum(CASE WHEN payment_method = 'bank_transfer' THEN amount END) * 0.01)
        ::DECIMAL(28, 2) AS bank_transfer_amount,
    (sum(CASE WHEN payment_method = 'gift_card' THEN amount END) * 0.01)
        ::DECIMAL(28, 2) AS gift_card_amount,
    coalesce(
        sum(amount * 0.01)
        FILTER (payment_method IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')),
        0
    )::DECIMAL(28, 2) AS listed_amount
FROM raw_orders o
LEFT JOIN raw_payments p ON p.order_id = o.id
GROUP BY o.id
