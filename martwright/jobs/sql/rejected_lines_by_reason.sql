-- Malformed lines per file and reason.
WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM csv_lines
    WHERE line_no <> 1
),
tested AS (
    SELECT
        file_name, table_name, line_no, line_text,
        [nullif(f, '') FOR f IN fields] AS v,
        [
            f = '' OR (regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL)
            FOR f IN fields
        ] AS is_int,
        [
            f = '' OR (regexp_full_match(f, '\d{4}-\d\d-\d\d')
                AND coalesce(year(try_cast(f AS DATE)) > 0, false))
            FOR f IN fields
        ] AS is_date
    FROM split
),
judged AS (
    SELECT
        *,
        CASE table_name
            WHEN 'raw_customers' THEN len(v) = 3 AND is_int[1]
            WHEN 'raw_orders' THEN len(v) = 4 AND is_int[1] AND is_int[2] AND is_date[3]
            WHEN 'raw_payments' THEN len(v) = 4 AND is_int[1] AND is_int[2] AND is_int[4]
        END IS TRUE AS loaded
    FROM tested
)
SELECT
    file_name,
    table_name,
    CASE
        WHEN table_name NOT IN ('raw_customers', 'raw_orders', 'raw_payments') THEN 'unknown_table'
        WHEN line_text = '' THEN 'empty_line'
        WHEN v IS NULL THEN 'bad_quoting'
        WHEN len(v) <> CASE table_name WHEN 'raw_customers' THEN 3 ELSE 4 END THEN 'field_count'
        ELSE 'bad_value'
    END AS reject_reason,
    count(*) AS n_lines,
    min(line_no) AS first_line_no
FROM judged
WHERE NOT loaded
GROUP BY 1, 2, 3
