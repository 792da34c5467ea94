-- Display and contact fields of each profile.
SELECT
    profile_id,
    first_name || ' ' || last_name AS full_name,
    length(first_name || ' ' || last_name)::INTEGER AS name_length,
    strpos(email, '@')::INTEGER AS at_position,
    CASE WHEN email IS NOT NULL THEN split_part(email, '@', 2) END AS email_domain,
    replace(ip_address, ':', '-') AS ip_dashed,
    right(last_name, 3) AS name_tail
FROM customer_profiles
