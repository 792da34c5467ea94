-- Events with impossible device times.
SELECT event_id, created_at, received_at
FROM web_events
WHERE created_at NOT BETWEEN TIMESTAMP '2024-01-01' AND received_at
