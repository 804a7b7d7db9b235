SELECT user_id, window_end,
       sum(evt_cnt)::BIGINT AS evt_cnt_7d, sum(error_evt)::BIGINT AS error_evt_7d,
       sum(tx_cnt)::BIGINT AS tx_cnt_7d, sum(failed_tx)::BIGINT AS failed_tx_7d,
       error_evt_7d / (evt_cnt_7d + 1) AS error_evt_rate,
       failed_tx_7d / (tx_cnt_7d + 1) AS failed_tx_rate
FROM (SELECT *, activity_date + unnest(range(7))::INT AS window_end FROM $daily_activity_refresh)
GROUP BY user_id, window_end
HAVING error_evt_rate > 0.3 AND failed_tx_rate > 0.3
