-- The distance of each event from its user's home.
WITH homes AS (
    SELECT * FROM customer_profiles
    WHERE NOT _deleted
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY customer_id)
)
SELECT
    event_id,
    profile_id,
    CASE WHEN isfinite(e.lat) AND isfinite(e.lon) AND isfinite(h.lat) AND isfinite(h.lon) THEN
        2 * 3961 * asin(sqrt(least(1, greatest(0,
            pow(sin(radians(h.lat - e.lat) / 2), 2)
            + cos(radians(e.lat)) * cos(radians(h.lat)) * pow(sin(radians(h.lon - e.lon) / 2), 2)
        ))))
    END AS distance_mi,
    distance_mi * 1.60934 AS distance_km
FROM web_events e
LEFT JOIN homes h ON h.customer_id = e.user_id
