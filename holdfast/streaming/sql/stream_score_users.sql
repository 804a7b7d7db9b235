SELECT user_id, churn_prob, churn_prob >= 0.4 AS high_risk,
       coalesce(churn_prob > 0.4 AND error_evt_rate > 0.3 AND failed_tx_rate > 0.3, false)
           AS do_not_contact
FROM $saved_model_scores JOIN $derived_features USING (user_id)
