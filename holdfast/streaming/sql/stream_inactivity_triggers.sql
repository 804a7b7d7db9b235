SELECT *
FROM (
    SELECT user_id, day AS last_active, day + 14 AS trigger_date,
           lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_on
    FROM $active_days
)
WHERE (returned_on IS NULL OR returned_on > trigger_date)
  AND trigger_date <= (SELECT max(load_date) FROM $activity)
