-- Traffic per visited path.
WITH visits AS (
    SELECT user_id, replace(replace(url, 'http://', ''), 'https://', '') AS address
    FROM web_events
)
SELECT
    CASE
        WHEN regexp_matches(address, '[/?]') THEN regexp_extract(address, '/([^?]*)', 1)
        ELSE address
    END AS path,
    count(*) AS n_events,
    count(DISTINCT user_id) AS n_users
FROM visits
GROUP BY 1
