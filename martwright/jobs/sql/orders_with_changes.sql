-- The orders and the order log, stacked by column name.
SELECT 'raw_orders' AS _source_relation, * REPLACE (order_date::TIMESTAMP AS order_date)
FROM raw_orders
UNION ALL BY NAME
SELECT
    'order_changes' AS _source_relation,
    * EXCLUDE (batch_no) REPLACE (order_date::TIMESTAMP AS order_date)
FROM order_changes
