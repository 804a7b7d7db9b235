-- The current run's scores of the labelled users.
SELECT user_id, churn_prob, churn_label
FROM risk_scores JOIN $churn_labels USING (user_id)
WHERE run_date = DATE '2026-05-12'
