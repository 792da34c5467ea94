-- The failures of the checks on the side feeds.
WITH counts (table_name, check_name, column_name, failures) AS (
    SELECT 'web_events', 'unique', 'event_id', count(*)
    FROM (SELECT event_id FROM web_events GROUP BY event_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'web_events', 'not_null_proportion', 'created_at',
        (count(created_at) < 0.99 * count(*))::BIGINT
    FROM web_events
    UNION ALL
    SELECT 'web_events', 'accepted_range', 'lat', count(*)
    FROM web_events WHERE lat NOT BETWEEN -90 AND 90
    UNION ALL
    SELECT 'web_events', 'accepted_range', 'lon', count(*)
    FROM web_events WHERE lon NOT BETWEEN -180 AND 180
    UNION ALL
    SELECT 'customer_profiles', 'relationships', 'customer_id', count(customer_id)
    FROM customer_profiles ANTI JOIN raw_customers ON id = customer_id
    UNION ALL
    SELECT 'subscription_periods', 'relationships', 'customer_id', count(customer_id)
    FROM subscription_periods ANTI JOIN raw_customers ON id = customer_id
    UNION ALL
    SELECT 'customer_profiles', 'not_empty_string', 'email', count(*)
    FROM customer_profiles WHERE email = ''
    UNION ALL
    SELECT 'customer_profiles', 'expression_is_true', 'trial_months', count(*)
    FROM customer_profiles WHERE trial_months < 0
    UNION ALL
    SELECT 'customer_profiles', 'not_constant', 'segment', (count(DISTINCT segment) = 1)::BIGINT
    FROM customer_profiles
    UNION ALL
    SELECT 'subscription_periods', 'not_null', 'valid_from', count(*)
    FROM subscription_periods WHERE valid_from IS NULL
    UNION ALL
    SELECT 'subscription_periods', 'unique_combination', 'subscription_id, valid_from', count(*)
    FROM (
        SELECT 1 FROM subscription_periods GROUP BY subscription_id, valid_from HAVING count(*) > 1
    )
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
