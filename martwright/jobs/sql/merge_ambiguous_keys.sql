-- Stored orders with several rows in the order log.
SELECT id, count(*) AS source_rows, count(DISTINCT (user_id, order_date, status)) AS n_versions
FROM order_changes
SEMI JOIN raw_orders USING (id)
GROUP BY id
HAVING count(*) > 1
