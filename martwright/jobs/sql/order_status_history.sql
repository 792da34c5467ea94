-- The stored status and the changes that set a new one, each lasting until the next.
WITH states AS (
    SELECT id, NULL::BIGINT AS change_id, status, NULL::TIMESTAMP AS changed_at FROM raw_orders
    UNION
    SELECT id, change_id, status, changed_at FROM order_changes WHERE id IS NOT NULL
),
spells AS (
    SELECT id AS order_id, change_id, status, changed_at AS valid_from
    FROM states
    WINDOW in_order AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST) AS valid_to
FROM spells
