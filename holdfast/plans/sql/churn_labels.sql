SELECT user_id, max(day) AS last_active,
       CASE WHEN max(day) < DATE '2026-04-12' THEN 1 ELSE 0 END AS churn_label
FROM $activity
WHERE user_id IS NOT NULL
GROUP BY user_id
