-- Profiles and spellings per city slug.
SELECT
    regexp_replace(regexp_replace(lower(city), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS slug,
    count(*) AS n_profiles,
    count(DISTINCT city) AS n_spellings
FROM customer_profiles
GROUP BY slug
