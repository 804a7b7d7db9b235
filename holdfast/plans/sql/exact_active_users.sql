-- What approx_active_users estimates.
WITH days AS $active_days,
windows AS (SELECT DISTINCT day AS activity_date, unnest([1, 7, 14, 30]) AS window_days FROM days)
SELECT activity_date, window_days, count(DISTINCT user_id) AS active_users
FROM windows JOIN days ON day <= activity_date AND day > activity_date - window_days
GROUP BY activity_date, window_days
