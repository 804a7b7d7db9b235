WITH placed AS (
    SELECT *, direction * (tx_date::DATE - first_day) AS d, coalesce(abs(amount), 0) AS size
    FROM (SELECT DISTINCT * FROM card_transactions) JOIN $feature_anchors USING (user_id)
)
SELECT anchor, user_id,
       count(*) FILTER (d < 1) AS tx_cnt_1d, sum(if(d < 1, size, 0))::DOUBLE AS tx_vol_1d,
       count(*) FILTER (d < 3) AS tx_cnt_3d, sum(if(d < 3, size, 0))::DOUBLE AS tx_vol_3d,
       count(*) FILTER (d < 7) AS tx_cnt_7d, sum(if(d < 7, size, 0))::DOUBLE AS tx_vol_7d,
       count(*) FILTER (d < 14) AS tx_cnt_14d, sum(if(d < 14, size, 0))::DOUBLE AS tx_vol_14d,
       count(*) FILTER (d < 7 AND category = 'purchase') AS purchase_7d,
       count(*) FILTER (d < 7 AND category = 'p2p') AS p2p_7d,
       count(*) FILTER (d < 7 AND category = 'atm') AS atm_7d,
       count(*) FILTER (d < 7 AND category = 'cashin') AS cashin_7d,
       max(if(d < 7, size, 0))::DOUBLE AS max_tx_7d,
       count(DISTINCT d) FILTER (d < 7) AS active_days_7d,
       count(*) FILTER (d < 7 AND status = 'failed') AS failed_tx_7d,
       count(*) FILTER (d < 7 AND category = 'p2p' AND size >= 250000) AS large_p2p_7d,
       count(*) FILTER (d < 7 AND category = 'p2p' AND size >= 450000) AS elite_p2p_7d,
       sum(if(status = 'success', size, 0))::DOUBLE AS proxy_ltv_90d
FROM placed
WHERE d BETWEEN 0 AND 89
GROUP BY anchor, user_id
