-- Each customer with their order history and lifetime value.
WITH history AS (
    SELECT
        user_id,
        min(order_date) AS first_order,
        max(order_date) AS most_recent_order,
        count(id) AS number_of_orders
    FROM raw_orders
    GROUP BY user_id
),
spent AS (
    SELECT user_id, (sum(amount) * 0.01)::DECIMAL(28, 2) AS customer_lifetime_value
    FROM raw_payments p
    JOIN raw_orders o ON o.id = p.order_id
    GROUP BY user_id
),
customer_model AS (
    SELECT
        c.id AS customer_id, first_name, last_name,
        first_order, most_recent_order, number_of_orders, customer_lifetime_value
    FROM raw_customers c
    LEFT JOIN history ON history.user_id = c.id
    LEFT JOIN spent ON spent.user_id = c.id
)
SELECT *, row_number() OVER (ORDER BY customer_id) AS id FROM customer_model
