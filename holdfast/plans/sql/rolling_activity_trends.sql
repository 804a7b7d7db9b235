WITH daily AS $daily_activity_refresh
SELECT now.user_id, now.activity_date,
       sum(past.tx_cnt) FILTER (now.activity_date - past.activity_date < 7)::BIGINT AS tx_cnt_7d,
       sum(past.tx_cnt)::BIGINT AS tx_cnt_14d,
       sum(past.evt_cnt) FILTER (now.activity_date - past.activity_date < 7)::BIGINT AS evt_cnt_7d,
       sum(past.evt_cnt)::BIGINT AS evt_cnt_14d,
       tx_cnt_7d / (tx_cnt_14d - tx_cnt_7d + 0.5) AS tx_trend,
       evt_cnt_7d / (evt_cnt_14d - evt_cnt_7d + 0.5) AS evt_trend
FROM daily AS now
JOIN daily AS past
    ON past.user_id = now.user_id AND now.activity_date - past.activity_date BETWEEN 0 AND 13
GROUP BY now.user_id, now.activity_date
