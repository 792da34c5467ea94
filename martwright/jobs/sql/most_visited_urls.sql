-- The hundred most frequent URLs.
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, url NULLS LAST))::INTEGER AS value_rank,
    url AS value,
    count(*) AS n_rows
FROM web_events
GROUP BY url
QUALIFY value_rank <= 100
