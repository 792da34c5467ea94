-- Payments by how far they can be attributed.
SELECT
    CASE
        WHEN o.id IS NULL THEN 'no_order'
        WHEN c.id IS NULL THEN 'no_customer'
        ELSE 'attributed'
    END AS fate,
    (payment_method IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')) IS TRUE
        AS listed_method,
    count(*) AS n_payments,
    count(*) - count(amount) AS n_null_amounts,
    (coalesce(sum(amount), 0) * 0.01)::DECIMAL(28, 2) AS amount
FROM raw_payments p
LEFT JOIN raw_orders o ON o.id = p.order_id
LEFT JOIN raw_customers c ON c.id = o.user_id
GROUP BY 1, 2
