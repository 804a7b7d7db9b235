SELECT user_id, coalesce(sum(output), 0) AS log_odds, 1 / (1 + exp(-log_odds)) AS churn_prob
FROM feature_store LEFT JOIN $tree_outputs USING (user_id)
GROUP BY user_id
