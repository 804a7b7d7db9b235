SELECT uplift_segment, count(*) AS users,
       round_even(avg(churn_prob) * 1000, 0) / 1000 AS avg_churn_prob,
       round_even(avg(pltv_predicted) * 1000, 0) / 1000 AS avg_pltv,
       round_even(sum(pltv_predicted) * 1000, 0) / 1000 AS total_pltv,
       round_even(avg(error_evt_rate) * 1000, 0) / 1000 AS avg_error_rate
FROM $action_segments
GROUP BY uplift_segment
