-- Customers who order again, per month of first order.
WITH aged AS (
    SELECT
        user_id,
        date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, order_date) AS age
    FROM raw_orders
    WHERE order_date IS NOT NULL AND user_id IN (SELECT id FROM raw_customers)
)
SELECT
    cohort_month,
    count(DISTINCT user_id) AS n_customers,
    count(DISTINCT user_id) FILTER (age = 1) AS month_1,
    count(DISTINCT user_id) FILTER (age = 2) AS month_2,
    count(DISTINCT user_id) FILTER (age = 3) AS month_3,
    count(DISTINCT user_id) FILTER (age >= 6) AS month_6_plus,
    count(DISTINCT user_id) FILTER (age >= 12) AS month_12_plus
FROM aged
GROUP BY cohort_month
