WITH placed AS (
    SELECT *, direction * (event_timestamp::DATE - first_day) AS d
    FROM (SELECT DISTINCT * FROM app_events) JOIN $feature_anchors USING (user_id)
)
SELECT anchor, user_id,
       count(*) FILTER (d < 1) AS evt_cnt_1d,
       count(*) FILTER (d < 7) AS evt_cnt_7d,
       count(DISTINCT event_type) FILTER (d < 7) AS uniq_evt_7d,
       count(*) AS evt_cnt_14d,
       count(*) FILTER (d < 7 AND event_type = 'open_card') AS open_card_7d,
       count(*) FILTER (d < 7 AND event_type = 'transfer') AS transfer_evt_7d,
       count(*) FILTER (d < 7 AND status = 'completed') AS completed_evt_7d,
       count(*) FILTER (d < 7 AND status = 'error') AS error_evt_7d
FROM placed
WHERE d BETWEEN 0 AND 13
GROUP BY anchor, user_id
