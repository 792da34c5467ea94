-- The count of every event label on every date, zero where there is none.
WITH labelled AS (
    SELECT
        received_at::DATE AS event_date,
        'n_'
        || regexp_replace(regexp_replace(lower(event), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g')
            AS label
    FROM web_events
),
cells AS (
    SELECT event_date, unnest((SELECT list_distinct(list(label)) FROM labelled)) AS column_name
    FROM (SELECT DISTINCT event_date FROM labelled)
)
SELECT c.event_date, column_name, count(label) AS n_events
FROM cells c
LEFT JOIN labelled l ON l.event_date = c.event_date AND l.label = c.column_name
GROUP BY c.event_date, column_name
