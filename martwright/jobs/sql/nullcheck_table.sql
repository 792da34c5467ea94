-- The profiles without empty strings.
SELECT * REPLACE (
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email, '') AS email,
    nullif(ip_address, '') AS ip_address,
    nullif(segment, '') AS segment,
    nullif(city, '') AS city,
    nullif(points, '') AS points,
    nullif(credit, '') AS credit,
    nullif(last_login, '') AS last_login,
    nullif(currency, '') AS currency,
    nullif(fax, '') AS fax
)
FROM customer_profiles
