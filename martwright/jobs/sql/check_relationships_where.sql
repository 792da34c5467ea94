-- Purchases by users without a live profile.
SELECT user_id AS id, NULL::BIGINT AS right_id
FROM web_events
WHERE event = 'purchase'
    AND user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customer_profiles WHERE customer_id = user_id AND NOT _deleted)
