SELECT user_id, churn_prob, pltv_predicted, value_cut, segment AS segment_live
FROM $segments_by_setting
WHERE run_date = DATE '2026-05-12' AND risk_pct = 55 AND percentile = 70
