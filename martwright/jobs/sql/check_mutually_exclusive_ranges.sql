-- Subscription periods that break each rule for gaps.
WITH ranges AS (
    SELECT
        subscription_id,
        valid_from AS lower_bound,
        coalesce(valid_to, DATE '2099-01-01') AS upper_bound
    FROM subscription_periods
),
paired AS (
    SELECT
        *,
        lead(lower_bound) OVER in_order AS next_lower_bound,
        lead(subscription_id) OVER in_order IS NULL AS is_last
    FROM ranges
    WINDOW in_order AS (PARTITION BY subscription_id ORDER BY lower_bound NULLS LAST, upper_bound)
)
SELECT 'allowed' AS gaps, * EXCLUDE (is_last)
FROM paired
WHERE (lower_bound < upper_bound AND (is_last OR upper_bound <= next_lower_bound)) IS NOT TRUE
UNION ALL
SELECT 'not_allowed' AS gaps, * EXCLUDE (is_last)
FROM paired
WHERE (lower_bound < upper_bound AND (is_last OR upper_bound = next_lower_bound)) IS NOT TRUE
UNION ALL
SELECT 'required' AS gaps, * EXCLUDE (is_last)
FROM paired
WHERE (lower_bound < upper_bound AND (is_last OR upper_bound < next_lower_bound)) IS NOT TRUE
