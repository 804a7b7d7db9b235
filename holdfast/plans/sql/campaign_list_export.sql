SELECT uplift_segment AS segment,
       row_number() OVER (PARTITION BY segment ORDER BY pltv_predicted DESC, user_id)::INT AS rank,
       count(*) OVER (PARTITION BY segment) AS segment_users,
       user_id, age, gender, acq_channel, churn_prob, pltv_predicted, tx_cnt_7d, evt_cnt_7d,
       error_evt_rate, product_depth
FROM $scored_users_export
WHERE uplift_segment <> 'Low Value Stable'
QUALIFY rank <= 200
