SELECT *, (as_of - last_active)::INT AS idle_days, if(idle_days > 30, 1, 0) AS churn_label
FROM (
    SELECT user_id, last_active, (SELECT max(load_date) FROM $activity) AS as_of FROM $churn_labels
)
