-- Users with at least so many orders.
WITH per_user AS (
    SELECT count(*) AS orders FROM raw_orders WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT generated_number, count(*) AS n_customers
FROM (SELECT unnest(generate_series(1, orders)) AS generated_number FROM per_user)
GROUP BY generated_number
