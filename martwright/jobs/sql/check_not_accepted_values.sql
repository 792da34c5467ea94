-- Placeholder cities in use.
SELECT DISTINCT city AS value_field
FROM customer_profiles
WHERE city IN ('unknown', 'n/a', 'test', 'none')
