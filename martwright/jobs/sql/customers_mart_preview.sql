-- The customers whose history differs between the raw tables and the later data.
WITH saved AS (
    SELECT id, user_id, order_date FROM order_changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
),
both_orders AS (
    SELECT 'old' AS side, id, user_id, order_date FROM raw_orders
    UNION ALL
    SELECT 'new', id, user_id, order_date FROM raw_orders ANTI JOIN saved USING (id)
    UNION ALL
    SELECT 'new', * FROM saved
),
paid AS (
    SELECT side, order_id AS id, sum(amount) AS cents
    FROM (
        SELECT unnest(['old', 'new']) AS side, order_id, amount FROM raw_payments
        UNION ALL
        SELECT 'new', order_id, amount FROM payment_batches
    )
    GROUP BY ALL
),
history AS (
    SELECT
        side, user_id, min(order_date) AS first_order, max(order_date) AS last_order,
        count(*) AS n_orders, (sum(cents) * 0.01)::DECIMAL(28, 2) AS spent
    FROM both_orders LEFT JOIN paid USING (side, id)
    GROUP BY ALL
)
SELECT
    c.id AS customer_id,
    o.first_order AS old_first_order, n.first_order AS new_first_order,
    o.last_order AS old_most_recent_order, n.last_order AS new_most_recent_order,
    o.n_orders AS old_number_of_orders, n.n_orders AS new_number_of_orders,
    o.spent AS old_lifetime_value, n.spent AS new_lifetime_value
FROM raw_customers c
LEFT JOIN history o ON o.user_id = c.id AND o.side = 'old'
LEFT JOIN history n ON n.user_id = c.id AND n.side = 'new'
WHERE (o.first_order, o.last_order, o.n_orders, o.spent)
    IS DISTINCT FROM (n.first_order, n.last_order, n.n_orders, n.spent)
