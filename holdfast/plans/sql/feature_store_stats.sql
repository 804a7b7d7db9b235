SELECT count(*) AS users,
       avg(tx_cnt_7d) AS avg_tx_7d,
       avg(tx_vol_7d) FILTER (NOT isnan(tx_vol_7d)) AS avg_vol_7d,
       count(*) FILTER (tx_cnt_7d = 0 AND evt_cnt_7d = 0) AS fully_inactive_7d,
       count(*) FILTER (tx_cnt_14d = 0) AS no_tx_14d,
       avg(proxy_ltv_90d) FILTER (NOT isnan(proxy_ltv_90d)) AS avg_pltv
FROM feature_store
