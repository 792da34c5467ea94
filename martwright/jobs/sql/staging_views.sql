-- The rows of the three staging views.
SELECT 'stg_customers' AS view_name, id AS customer_id, first_name, last_name
FROM raw_customers
UNION ALL BY NAME
SELECT 'stg_orders' AS view_name, id AS order_id, user_id AS customer_id, order_date, status
FROM raw_orders
UNION ALL BY NAME
SELECT
    'stg_payments' AS view_name, id AS payment_id, order_id, payment_method,
    (amount * 0.01)::DECIMAL(18, 2) AS amount
FROM raw_payments
