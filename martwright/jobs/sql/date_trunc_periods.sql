-- Events per calendar period at six grains.
WITH grains AS (
    SELECT
        created_at,
        unnest(['hour', 'day', 'week', 'month', 'quarter', 'year']) AS grain,
        unnest([NULL, NULL, NULL, 1, 3, 12]) AS n_months
    FROM web_events
)
SELECT
    grain,
    date_trunc(grain, created_at)::TIMESTAMP AS period_start,
    (date_trunc(grain, created_at) + to_months(n_months))::DATE - 1 AS last_day,
    count(*) AS n_events
FROM grains
GROUP BY 1, 2, 3
