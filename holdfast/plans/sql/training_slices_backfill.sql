WITH days AS $active_days,
slices AS (
    SELECT try_cast(anchor AS DATE) AS cutoff_date, * EXCLUDE (anchor) FROM $anchored_features
), labels AS (
    SELECT cutoff_date, user_id,
           (NOT bool_or(day >= cutoff_date AND day < cutoff_date + 31))::INT AS churn_label
    FROM slices JOIN days USING (user_id)
    GROUP BY cutoff_date, user_id
    HAVING min(day) < cutoff_date
)
SELECT * FROM slices JOIN labels USING (cutoff_date, user_id)
