-- Orders and revenue per last campaign source.
WITH valued AS (
    SELECT o.id, o.order_date, (sum(p.amount) * 0.01)::DECIMAL(28, 2) AS amount
    FROM raw_orders o
    LEFT JOIN raw_payments p ON p.order_id = o.id
    GROUP BY o.id, o.order_date
),
purchases AS (
    SELECT order_id, user_id, created_at
    FROM web_events
    WHERE event = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id) = 1
),
touches AS (
    SELECT
        event_id, user_id, created_at,
        nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source
    FROM web_events
    WHERE utm_source IS NOT NULL
),
credited AS (
    SELECT p.order_id, t.utm_source
    FROM purchases p
    LEFT JOIN touches t
        ON t.user_id = p.user_id
        AND t.created_at BETWEEN p.created_at - INTERVAL 7 DAY AND p.created_at
    QUALIFY
        row_number() OVER (PARTITION BY p.order_id ORDER BY t.created_at DESC, event_id DESC) = 1
)
SELECT utm_source, count(*) AS n_orders, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM credited
JOIN valued ON valued.id = credited.order_id
GROUP BY utm_source
