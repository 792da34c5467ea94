-- The profiles' business columns, prefixed.
SELECT COLUMNS(
    * EXCLUDE (profile_id, _deleted, first_name, last_name, email, ip_address, lat, lon, fax)
) AS 'src_\0'
FROM customer_profiles
