SELECT user_id, day AS activity_date,
       count(*) FILTER (is_event) AS evt_cnt,
       count(*) FILTER (is_event AND status = 'error') AS error_evt,
       count(*) FILTER (NOT is_event) AS tx_cnt,
       count(*) FILTER (NOT is_event AND status = 'failed') AS failed_tx,
       coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS tx_vol
FROM (SELECT DISTINCT * FROM $activity)
WHERE user_id IS NOT NULL AND day IS NOT NULL
GROUP BY user_id, day
