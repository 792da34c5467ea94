-- The dates that follow from each profile's trial.
SELECT
    profile_id,
    created_at + to_months(trial_months) AS trial_end,
    trial_end - INTERVAL 36 HOUR AS reminder_at,
    trial_end + INTERVAL 14 DAY AS grace_end,
    created_at + INTERVAL 1 YEAR AS anniversary
FROM customer_profiles
