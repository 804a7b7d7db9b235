SELECT user_id, max(active_at) FILTER (is_event) AS last_event,
       max(active_at) FILTER (NOT is_event) AS last_tx,
       max(active_at) AS last_any, max(load_date) AS last_load_date
FROM $activity
WHERE user_id IS NOT NULL
GROUP BY user_id
