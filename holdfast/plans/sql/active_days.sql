-- The dates on which each user was active.
SELECT DISTINCT user_id, day FROM $activity WHERE user_id IS NOT NULL AND day IS NOT NULL
