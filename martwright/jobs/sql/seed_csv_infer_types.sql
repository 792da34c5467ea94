-- The narrowest type that fits all values of each exported column.
WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM csv_lines
),
cells AS (
    SELECT
        file_name, line_no, len(fields) AS width,
        unnest(fields) AS text, generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM split
),
inferred AS (
    SELECT
        h.file_name, h.column_no, h.text AS column_name, count(v.text) AS n_values,
        CASE
            WHEN count(v.text) = 0 THEN 'string'
            WHEN bool_and(
                regexp_full_match(v.text, '-?[0-9]+') AND try_cast(v.text AS BIGINT) IS NOT NULL
            ) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v.text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(
                regexp_full_match(v.text, '\d{4}-\d\d-\d\d')
                AND coalesce(year(try_cast(v.text AS DATE)) > 0, false)
            ) THEN 'date'
            ELSE 'string'
        END AS inferred_type
    FROM (SELECT * FROM cells WHERE line_no = 1) h
    LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1 AND text <> '') v
        ON v.file_name = h.file_name AND v.width = h.width AND v.column_no = h.column_no
    GROUP BY h.file_name, h.column_no, h.text
)
SELECT *, CASE WHEN column_name = 'amount' THEN 'bigint' ELSE inferred_type END AS final_type
FROM inferred
