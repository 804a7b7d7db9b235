WITH rescored AS (
    SELECT user_id, churn_prob, error_evt_rate > 0.3 AND failed_tx_rate > 0.3 AS friction,
           coalesce(pltv_predicted, 0) >= median(coalesce(pltv_predicted, 0)) OVER () AS valuable
    FROM $saved_model_scores
    JOIN $derived_features USING (user_id)
    LEFT JOIN $max_value_per_user USING (user_id)
), published AS (
    SELECT * FROM risk_scores WHERE run_date = DATE '2026-05-05'
)
SELECT user_id, churn_prob,
       CASE
           WHEN friction AND churn_prob > 0.4 THEN 'Sleeping Dogs'
           WHEN churn_prob >= 0.4 THEN if(valuable, 'Persuadables', 'Lost Causes')
           ELSE if(valuable, 'Sure Things', 'Low Value Stable')
       END AS uplift_segment,
       DATE '2026-05-12' AS scored_on,
       if(user_id IN (SELECT user_id FROM published), 'updated', 'inserted') AS outcome
FROM rescored
UNION ALL
SELECT user_id, churn_prob, NULL, run_date, 'kept' FROM published ANTI JOIN rescored USING (user_id)
