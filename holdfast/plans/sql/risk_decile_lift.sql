WITH ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY churn_prob DESC, user_id) - 1) // count(*) OVER ()
               AS tenth
    FROM $labelled_scores
), deciles AS (
    SELECT tenth::INT + 1 AS decile, count(*) AS users, sum(churn_label)::BIGINT AS churned,
           avg(churn_prob) AS avg_churn_prob, avg(churn_label) AS churn_rate
    FROM ranked
    GROUP BY tenth
)
SELECT *, churn_rate / nullif(sum(churned) OVER () / sum(users) OVER (), 0) AS lift,
       sum(churned) OVER (ORDER BY decile) / nullif(sum(churned) OVER (), 0) AS captured_share
FROM deciles
