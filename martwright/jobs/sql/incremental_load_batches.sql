-- Each order followed through the batches, and numbered by when it first appeared.
WITH RECURSIVE offered AS (
    SELECT id, NULL::INTEGER AS batch_no, user_id, order_date, status FROM raw_orders
    UNION ALL
    SELECT id, batch_no, user_id, order_date, status
    FROM order_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_no ORDER BY change_id DESC) = 1
),
versions AS (
    SELECT
        id, batch_no, struct_pack(user_id, order_date, status) AS s,
        row_number() OVER (PARTITION BY id ORDER BY batch_no NULLS FIRST) AS n,
        count(*) OVER (PARTITION BY id) AS last_n
    FROM offered
),
merged AS (
    SELECT id, batch_no AS first_batch, s AS t, n, last_n FROM versions WHERE n = 1
    UNION ALL
    SELECT
        m.id, m.first_batch,
        CASE
            WHEN t.user_id <> s.user_id OR t.order_date <> s.order_date OR t.status <> s.status
            THEN s ELSE t
        END,
        v.n, v.last_n
    FROM merged m
    JOIN versions v ON v.id = m.id AND v.n = m.n + 1
)
SELECT
    m.id AS order_id, t.user_id AS customer_id, t.order_date AS order_date, t.status AS status,
    row_number() OVER (ORDER BY first_batch NULLS FIRST, m.id) AS id
FROM merged m
WHERE n = last_n
