SELECT user_id, last_active, churn_label, pltv_predicted, segment,
       coalesce(acq_channel, 'organic') AS acq_channel, coalesce(gender, 'Unknown') AS gender
FROM feature_store
JOIN $churn_labels USING (user_id)
LEFT JOIN $max_value_per_user USING (user_id)
LEFT JOIN $best_tier_per_user USING (user_id)
LEFT JOIN $first_channel_per_user USING (user_id)
