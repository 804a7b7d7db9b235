SELECT load_date,
       count(*) FILTER (user_id IS NOT NULL AND event_timestamp IS NOT NULL) AS kept,
       count(*) FILTER (user_id IS NULL) AS no_user,
       count(*) FILTER (user_id IS NOT NULL AND event_timestamp IS NULL) AS no_time,
       count(*) FILTER (user_id IS NOT NULL AND event_timestamp::DATE < load_date) AS late
FROM (SELECT DISTINCT * FROM app_events)
GROUP BY load_date
