-- Traffic per campaign.
SELECT
    nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source,
    nullif(split_part(split_part(url, 'utm_medium=', 2), '&', 1), '') AS utm_medium,
    nullif(split_part(split_part(url, 'utm_campaign=', 2), '&', 1), '') AS utm_campaign,
    count(*) AS n_events,
    count(DISTINCT user_id) AS n_users
FROM web_events
GROUP BY 1, 2, 3
