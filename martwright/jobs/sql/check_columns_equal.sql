-- Profiles whose last name is not their customer's.
SELECT profile_id, customer_id, p.last_name AS actual, c.last_name AS expected
FROM customer_profiles p
JOIN raw_customers c ON c.id = p.customer_id
WHERE p.last_name <> c.last_name
