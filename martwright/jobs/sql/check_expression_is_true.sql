-- Completed orders whose amounts don't add up.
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
)
SELECT paid.*
FROM paid
JOIN raw_orders ON id = order_id
WHERE status = 'completed'
    AND credit_card_amount + coupon_amount + bank_transfer_amount + gift_card_amount <> amount
