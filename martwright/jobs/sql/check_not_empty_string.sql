-- Profiles with an empty e-mail.
SELECT profile_id, customer_id FROM customer_profiles WHERE email = ''
