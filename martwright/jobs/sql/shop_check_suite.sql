-- The failures of the shop's twenty checks.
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
history AS (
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
),
counts (table_name, check_name, column_name, failures) AS (
    SELECT 'stg_customers', 'unique', 'customer_id', count(id)
    FROM (SELECT id FROM raw_customers GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_customers', 'not_null', 'customer_id', count(*)
    FROM raw_customers WHERE id IS NULL
    UNION ALL
    SELECT 'stg_orders', 'unique', 'order_id', count(id)
    FROM (SELECT id FROM raw_orders GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_orders', 'not_null', 'order_id', count(*)
    FROM raw_orders WHERE id IS NULL
    UNION ALL
    SELECT 'stg_payments', 'unique', 'payment_id', count(id)
    FROM (SELECT id FROM raw_payments GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_payments', 'not_null', 'payment_id', count(*)
    FROM raw_payments WHERE id IS NULL
    UNION ALL
    SELECT 'customers', 'unique', 'customer_id', count(customer_id)
    FROM (SELECT customer_id FROM customer_model GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'customers', 'not_null', 'customer_id', count(*)
    FROM customer_model WHERE customer_id IS NULL
    UNION ALL
    SELECT 'orders', 'unique', 'order_id', count(order_id)
    FROM (SELECT order_id FROM order_model GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'orders', 'not_null', 'order_id', count(*)
    FROM order_model WHERE order_id IS NULL
    UNION ALL
    SELECT 'stg_orders', 'accepted_values', 'status', count(DISTINCT status)
    FROM raw_orders
    WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
    UNION ALL
    SELECT 'orders', 'accepted_values', 'status', count(DISTINCT status)
    FROM order_model
    WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
    UNION ALL
    SELECT 'stg_payments', 'accepted_values', 'payment_method', count(DISTINCT payment_method)
    FROM raw_payments
    WHERE payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
    UNION ALL
    SELECT 'orders', 'not_null', 'customer_id', count(*)
    FROM order_model WHERE customer_id IS NULL
    UNION ALL
    SELECT 'orders', 'not_null', 'amount', count(*)
    FROM order_model WHERE amount IS NULL
    UNION ALL
    SELECT 'orders', 'not_null', 'credit_card_amount', count(*)
    FROM order_model WHERE credit_card_amount IS NULL
    UNION ALL
    SELECT 'orders', 'not_null', 'coupon_amount', count(*)
    FROM order_model WHERE coupon_amount IS NULL
    UNION ALL
    SELECT 'orders', 'not_null', 'bank_transfer_amount', count(*)
    FROM order_model WHERE bank_transfer_amount IS NULL
    UNION ALL
    SELECT 'orders', 'not_null', 'gift_card_amount', count(*)
    FROM order_model WHERE gift_card_amount IS NULL
    UNION ALL
    SELECT 'orders', 'relationships', 'customer_id', count(customer_id)
    FROM order_model ANTI JOIN customer_model USING (customer_id)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
