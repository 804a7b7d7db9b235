WITH members AS (
    SELECT run_date, churn_prob, churn_label,
           unnest(['all', 'gender', 'acq_channel']) AS dimension,
           unnest(['all', coalesce(gender, 'Unknown'), coalesce(acq_channel, 'organic')])
               AS group_value
    FROM risk_scores
    JOIN $churn_labels USING (user_id)
    LEFT JOIN feature_store USING (user_id)
    LEFT JOIN $first_channel_per_user USING (user_id)
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM members
    WINDOW by_score AS (PARTITION BY run_date, dimension, group_value ORDER BY churn_prob)
)
SELECT run_date, dimension, group_value, count(*) AS users, sum(churn_label)::BIGINT AS churned,
       (sum(mid_rank * churn_label) - churned * (churned + 1) / 2)
           / nullif(churned * (users - churned), 0) AS auc_roc
FROM ranked
GROUP BY run_date, dimension, group_value
