SELECT user_id, churn_prob, pltv_predicted, value_cut, error_evt_rate, failed_tx_rate,
       segment AS uplift_segment
FROM $segments_by_setting
WHERE run_date = DATE '2026-05-12' AND risk_pct = 40 AND percentile = 50
