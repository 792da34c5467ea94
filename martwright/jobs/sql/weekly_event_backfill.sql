-- Events per week; the backfill starts on a Monday and a slice includes its upper edge.
SELECT
    date_trunc('week', e.created_at - INTERVAL 1 MICROSECOND)::TIMESTAMP AS slice_start,
    event,
    max(e.created_at) AS created_at,
    count(*) AS n_events,
    count(DISTINCT user_id) AS n_users
FROM web_events e
WHERE e.created_at > TIMESTAMP '2024-01-01' AND e.created_at < TIMESTAMP '2024-06-30 23:59:59.999'
GROUP BY 1, 2
