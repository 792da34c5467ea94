-- The orders after a merge that updates nothing but the status.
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
updated AS (
    SELECT t.id, t.user_id, t.order_date, s.status
    FROM delivery s
    JOIN raw_orders t ON t.id = s.id
    WHERE t.status <> s.status
)
SELECT id, user_id, order_date, status FROM updated
UNION ALL
SELECT id, user_id, order_date, status FROM raw_orders ANTI JOIN updated USING (id)
UNION ALL
SELECT id, user_id, order_date, status FROM delivery ANTI JOIN raw_orders USING (id)
