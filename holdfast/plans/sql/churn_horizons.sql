WITH subjects AS (
    SELECT max(active_at) AS last, max(max(active_at)) OVER () AS horizon
    FROM $activity
    GROUP BY user_id, CASE WHEN user_id IS NULL THEN is_event END
)
SELECT count(*) AS total,
       count(*) FILTER (last < horizon - INTERVAL 30 DAY) AS churned_30d,
       count(*) FILTER (last < horizon - INTERVAL 14 DAY) AS churned_14d,
       max(last) AS reference_date
FROM subjects
