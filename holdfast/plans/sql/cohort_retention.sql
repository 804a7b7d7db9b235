WITH members AS (
    SELECT user_id, registration_date, date_trunc('week', registration_date)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', registration_date)) AS cohort_users
    FROM app_users
)
SELECT cohort_week, ((day - registration_date) // 7)::INT AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM members JOIN $active_days USING (user_id)
WHERE day >= registration_date
GROUP BY cohort_week, week_no, cohort_users
