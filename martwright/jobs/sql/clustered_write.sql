-- Clustering changes where rows lie, not what they are.
SELECT * FROM web_events
