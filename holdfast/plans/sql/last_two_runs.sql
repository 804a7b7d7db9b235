-- Each user's segment and score in the previous and the current run; null where not scored.
SELECT user_id, max(pltv_predicted) AS pltv_predicted,
       max(segment) FILTER (run_date = DATE '2026-05-05') AS old_segment,
       max(segment) FILTER (run_date = DATE '2026-05-12') AS new_segment,
       max(churn_prob) FILTER (run_date = DATE '2026-05-05') AS old_prob,
       max(churn_prob) FILTER (run_date = DATE '2026-05-12') AS new_prob
FROM $segments_by_setting
WHERE run_date IN (DATE '2026-05-05', DATE '2026-05-12') AND risk_pct = 40 AND percentile = 50
GROUP BY user_id
