-- Customers with several live profiles.
SELECT customer_id, count(*) AS n_rows
FROM customer_profiles
WHERE NOT _deleted AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
