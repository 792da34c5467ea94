-- The orders after a merge that brings the column channel.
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
    SELECT s.*
    FROM delivery s
    JOIN raw_orders t ON t.id = s.id
    WHERE t.user_id <> s.user_id
        OR t.order_date <> s.order_date
        OR t.status <> s.status
)
SELECT id, user_id, order_date, status, channel FROM updated
UNION ALL
SELECT id, user_id, order_date, status, NULL FROM raw_orders ANTI JOIN updated USING (id)
UNION ALL
SELECT id, user_id, order_date, status, channel FROM delivery ANTI JOIN raw_orders USING (id)
