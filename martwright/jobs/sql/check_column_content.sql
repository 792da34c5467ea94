-- How well each column of the profiles is filled.
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM customer_profiles)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT
    column_name,
    count(cell) / (SELECT nullif(count(*), 0) FROM customer_profiles) AS not_null_proportion,
    count(cell) = 0 AS fails_at_least_one,
    count(DISTINCT cell) = 1 AS fails_not_constant,
    count(cell) < (SELECT 0.95 * count(*) FROM customer_profiles) AS fails_proportion
FROM (SELECT column_name FROM (DESCRIBE customer_profiles))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
