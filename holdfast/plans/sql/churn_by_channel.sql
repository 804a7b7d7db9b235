WITH labelled AS (
    SELECT coalesce(acq_channel, 'organic') AS acq_channel, churn_label, pltv_predicted
    FROM $churn_labels
    LEFT JOIN $first_channel_per_user USING (user_id)
    LEFT JOIN $max_value_per_user USING (user_id)
)
SELECT acq_channel, regexp_full_match(acq_channel, 'affiliate_[1-9]')::INT AS is_paid_channel,
       count(*) AS users, sum(churn_label)::BIGINT AS churned, avg(churn_label) AS churn_rate,
       sum(churn_label * coalesce(pltv_predicted, 0)) AS churned_pltv
FROM labelled
GROUP BY acq_channel
