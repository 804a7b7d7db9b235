WITH labelled AS (
    SELECT age // 10 * 10 AS age_band, coalesce(gender, 'Unknown') AS gender,
           coalesce(city, 'Unknown') AS city, churn_label
    FROM app_users JOIN $churn_labels USING (user_id)
    WHERE age BETWEEN 14 AND 75
)
SELECT age_band, gender, city, count(*) AS users, sum(churn_label)::BIGINT AS churned,
       avg(churn_label) AS churn_rate
FROM labelled
GROUP BY CUBE (age_band, gender, city)
HAVING count(*) > 0
