-- The orders after a merge that matches only recent stored rows.
WITH saved AS (
    SELECT * FROM order_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
),
delivery AS (
    SELECT * FROM saved
    UNION ALL
    SELECT DISTINCT * FROM order_changes WHERE id IS NULL
),
recent AS (
    SELECT * FROM raw_orders WHERE order_date >= DATE '2024-04-01'
),
updated AS (
    SELECT s.*
    FROM delivery s
    JOIN recent t ON t.id = s.id
    WHERE t.user_id <> s.user_id
        OR t.order_date <> s.order_date
        OR t.status <> s.status
)
SELECT id, user_id, order_date, status FROM updated
UNION ALL
SELECT id, user_id, order_date, status FROM raw_orders ANTI JOIN updated USING (id)
UNION ALL
SELECT id, user_id, order_date, status FROM delivery ANTI JOIN recent USING (id)
