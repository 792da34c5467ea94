-- Five attributes of each profile as text.
SELECT profile_id, customer_id, 'segment' AS field_name, segment::VARCHAR AS value
FROM customer_profiles
UNION ALL
SELECT profile_id, customer_id, 'city' AS field_name, city::VARCHAR AS value
FROM customer_profiles
UNION ALL
SELECT profile_id, customer_id, 'trial_months' AS field_name, trial_months::VARCHAR AS value
FROM customer_profiles
UNION ALL
SELECT profile_id, customer_id, 'is_active' AS field_name, is_active::VARCHAR AS value
FROM customer_profiles
UNION ALL
SELECT profile_id, customer_id, '_deleted' AS field_name, _deleted::VARCHAR AS value
FROM customer_profiles
