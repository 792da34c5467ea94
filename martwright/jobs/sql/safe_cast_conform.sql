-- The profiles' text values in standard types.
WITH shaped AS (
    SELECT
        profile_id,
        is_active,
        regexp_extract(points, '^ *([+-]?\d+) *$', 1) AS points,
        regexp_extract(credit, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS credit,
        try_cast(
            regexp_extract(
                last_login, '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?) *$', 1
            ) AS TIMESTAMP
        ) AS login
    FROM customer_profiles
)
SELECT
    profile_id,
    try_cast(points AS INTEGER) AS points_int,
    try_cast(points AS BIGINT) AS points_bigint,
    try_cast(credit AS DECIMAL(28, 6)) AS credit_numeric,
    try_cast(credit AS DOUBLE) AS credit_float,
    CASE WHEN year(login) > 0 THEN login END AS last_login,
    is_active::VARCHAR AS is_active
FROM shaped
