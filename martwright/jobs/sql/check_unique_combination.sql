-- Actions recorded more than once.
SELECT user_id, event, created_at
FROM web_events
GROUP BY user_id, event, created_at
HAVING count(*) > 1
