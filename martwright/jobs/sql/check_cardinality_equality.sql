-- Counts per user that only orders or only purchases have.
WITH a AS (
    SELECT user_id, count(*) AS num_rows FROM raw_orders GROUP BY user_id
),
b AS (
    SELECT user_id, count(*) AS num_rows FROM web_events WHERE event = 'purchase' GROUP BY user_id
)
(SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
(SELECT * FROM b EXCEPT SELECT * FROM a)
