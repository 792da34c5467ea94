-- Hours with events that don't follow the hour before.
SELECT received_hour, lag(received_hour) OVER (ORDER BY received_hour) AS previous_received_hour
FROM (SELECT DISTINCT date_trunc('hour', received_at) AS received_hour FROM web_events)
QUALIFY received_hour <> previous_received_hour + INTERVAL 1 HOUR
