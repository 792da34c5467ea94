-- How the sizes of three pairs of tables compare.
WITH counts (model, compare_model, count_a, count_b) AS (
    SELECT
        'raw_customers', 'customer_profiles',
        (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM customer_profiles)
    UNION ALL
    SELECT
        'raw_orders', 'raw_payments',
        (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM raw_payments)
    UNION ALL
    SELECT
        'payment_batches', 'raw_payments',
        (SELECT count(*) FROM payment_batches), (SELECT count(*) FROM raw_payments)
)
SELECT
    *,
    abs(count_a - count_b) AS diff_count,
    CASE WHEN count_a < count_b THEN 0 WHEN count_a = count_b THEN 1 ELSE count_a - count_b END
        AS row_count_delta
FROM counts
