-- Orders per ten-dollar bucket.
WITH valued AS (
    SELECT o.id, o.order_date, (sum(p.amount) * 0.01)::DECIMAL(28, 2) AS amount
    FROM raw_orders o
    LEFT JOIN raw_payments p ON p.order_id = o.id
    GROUP BY o.id, o.order_date
)
SELECT
    CASE WHEN amount < 0 THEN 0 WHEN amount >= 200 THEN 21 ELSE floor(amount * 0.1) + 1 END::INTEGER
        AS bucket,
    count(*) AS n_orders,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM valued
GROUP BY bucket
