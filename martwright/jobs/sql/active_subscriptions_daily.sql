-- Subscriptions and subscribers covered on each day.
WITH spine AS (
    SELECT unnest(range(DATE '2022-07-01', DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS date_day
)
SELECT
    date_day,
    count(DISTINCT subscription_id) AS n_subscriptions,
    count(DISTINCT customer_id) AS n_customers
FROM spine
LEFT JOIN subscription_periods
    ON date_day >= valid_from AND date_day < coalesce(valid_to, DATE '2024-07-01')
GROUP BY date_day
