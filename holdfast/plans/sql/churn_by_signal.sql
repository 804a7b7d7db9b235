WITH signs AS (
    SELECT churn_label,
           unnest(['falling_events', 'falling_transactions', 'high_error_rate', 'not_monetised'])
               AS signal,
           unnest([evt_trend < 1, tx_trend < 1, error_evt_rate > 0.3, proxy_ltv_90d = 0]) AS shown
    FROM $stored_numbers JOIN $derived_features USING (user_id) JOIN $churn_labels USING (user_id)
)
SELECT signal, CASE shown WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS state,
       count(*) AS users, sum(churn_label)::BIGINT AS churned, avg(churn_label) AS churn_rate,
       avg(churn_label) / (SELECT nullif(avg(churn_label), 0) FROM signs) AS lift
FROM signs
GROUP BY signal, shown
