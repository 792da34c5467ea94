-- Payment ids that don't follow the one before.
SELECT id, lag(id) OVER (ORDER BY id) AS previous_id
FROM raw_payments
WHERE id IS NOT NULL
QUALIFY id <> previous_id::HUGEINT + 1
