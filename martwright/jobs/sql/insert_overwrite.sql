-- The orders that are not overwritten, and the whole delivery.
WITH saved AS (
    SELECT * FROM order_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
),
delivery AS (
    SELECT * FROM saved
    UNION ALL
    SELECT DISTINCT * FROM order_changes WHERE id IS NULL
)
SELECT id, user_id, order_date, status
FROM raw_orders
WHERE (order_date >= DATE '2024-06-01' AND status <> 'completed') IS NOT TRUE
UNION ALL
SELECT id, user_id, order_date, status FROM delivery
