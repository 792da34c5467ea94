-- Where the backfill of 2024 resumes and how many periods remain.
WITH bounds AS (
    SELECT
        coalesce(max(received_at), TIMESTAMP '2024-01-01') AS start_timestamp,
        TIMESTAMP '2024-12-31 23:59:59.999' AS stop_timestamp
    FROM web_events
)
SELECT 'day' AS period, *, 1 + date_diff('day', start_timestamp, stop_timestamp) AS num_periods
FROM bounds
UNION ALL
SELECT
    'week', *,
    1 + floor((stop_timestamp::DATE - DATE '1970-01-04') / 7)::BIGINT
    - floor((start_timestamp::DATE - DATE '1970-01-04') / 7)::BIGINT
FROM bounds
UNION ALL
SELECT 'month', *, 1 + date_diff('month', start_timestamp, stop_timestamp)
FROM bounds
