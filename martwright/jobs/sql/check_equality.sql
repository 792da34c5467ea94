-- Ids and names that only one side has.
WITH a AS (
    SELECT id AS customer_id, first_name, last_name FROM raw_customers
),
b AS (
    SELECT customer_id, first_name, last_name FROM customer_profiles WHERE NOT _deleted
)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
