-- Orders and revenue on every day.
WITH valued AS (
    SELECT o.id, o.order_date, (sum(p.amount) * 0.01)::DECIMAL(28, 2) AS amount
    FROM raw_orders o
    LEFT JOIN raw_payments p ON p.order_id = o.id
    GROUP BY o.id, o.order_date
),
spine AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS date_day
    FROM raw_orders
)
SELECT date_day, count(id) AS n_orders, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM spine
LEFT JOIN valued ON order_date = date_day
GROUP BY date_day
