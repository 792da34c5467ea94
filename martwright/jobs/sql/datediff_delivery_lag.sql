-- Boundaries crossed between an event's two times.
SELECT
    event_id,
    date_diff('year', date_trunc('year', created_at), date_trunc('year', received_at))
        AS lag_years,
    date_diff('quarter', date_trunc('quarter', created_at), date_trunc('quarter', received_at))
        AS lag_quarters,
    date_diff('month', date_trunc('month', created_at), date_trunc('month', received_at))
        AS lag_months,
    floor((received_at::DATE - DATE '1970-01-04') / 7)::BIGINT
    - floor((created_at::DATE - DATE '1970-01-04') / 7)::BIGINT AS lag_weeks,
    date_diff('day', date_trunc('day', created_at), date_trunc('day', received_at))
        AS lag_days,
    date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', received_at))
        AS lag_hours,
    date_diff('minute', date_trunc('minute', created_at), date_trunc('minute', received_at))
        AS lag_minutes,
    date_diff('second', date_trunc('second', created_at), date_trunc('second', received_at))
        AS lag_seconds,
    date_diff(
        'millisecond', date_trunc('millisecond', created_at), date_trunc('millisecond', received_at)
    ) AS lag_milliseconds,
    date_diff('microsecond', created_at, received_at) AS lag_microseconds
FROM web_events
