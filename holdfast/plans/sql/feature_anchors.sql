-- Per user, the dates that feature windows start from, and whether they run forward or back.
-- The window of N days holds the days d with 0 <= direction * (d - first_day) < N.
WITH users AS (SELECT user_id FROM $activity UNION SELECT user_id FROM user_products),
cutoffs AS (SELECT user_id, DATE '2026-02-22' + 7 * unnest(range(8))::INT AS day FROM users)
SELECT user_id, day::VARCHAR AS anchor, day - 1 AS first_day, -1 AS direction FROM cutoffs
UNION ALL
SELECT user_id, 'registration', registration_date, 1 FROM app_users
