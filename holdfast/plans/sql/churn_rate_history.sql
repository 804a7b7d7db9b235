WITH weeks AS (
    SELECT DATE '2026-02-03' + 7 * range::INT AS reference_date FROM range(15)
), states AS (
    SELECT reference_date, user_id,
           max(day) < reference_date - 30 AS now,
           coalesce(max(day) FILTER (day <= reference_date - 7) < reference_date - 37, false) AS was
    FROM weeks JOIN $active_days ON day <= reference_date
    GROUP BY reference_date, user_id
)
SELECT reference_date, count(user_id) AS users, count(*) FILTER (now) AS churned,
       avg(now::INT) AS churn_rate,
       count(*) FILTER (now AND NOT was) AS newly_churned,
       count(*) FILTER (was AND NOT now) AS returned
FROM weeks LEFT JOIN states USING (reference_date)
GROUP BY reference_date
