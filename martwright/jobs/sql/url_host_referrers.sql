-- Traffic per referring host.
SELECT
    regexp_extract(
        replace(replace(replace(referrer, 'android-app://', ''), 'http://', ''), 'https://', ''),
        '^[^/?]*'
    ) AS host,
    count(*) AS n_events,
    count(DISTINCT user_id) AS n_users
FROM web_events
GROUP BY 1
