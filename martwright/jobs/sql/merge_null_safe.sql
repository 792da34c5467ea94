-- The orders after a merge that also sees changes to and from null.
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
    WHERE t.user_id IS DISTINCT FROM s.user_id
        OR t.order_date IS DISTINCT FROM s.order_date
        OR t.status IS DISTINCT FROM s.status
)
SELECT id, user_id, order_date, status, 'updated' AS merge_action FROM updated
UNION ALL
SELECT id, user_id, order_date, status, 'unchanged' FROM raw_orders ANTI JOIN updated USING (id)
UNION ALL
SELECT id, user_id, order_date, status, 'inserted' FROM delivery ANTI JOIN raw_orders USING (id)
