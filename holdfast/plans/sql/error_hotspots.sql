WITH types AS (
    SELECT event_type, count(*) AS events, count(*) FILTER (status = 'error') AS errors,
           errors / count(*) AS error_rate,
           count(*) FILTER (status = 'error' AND uplift_segment = 'Sleeping Dogs')
               AS frustrated_errors,
           count(DISTINCT user_id) FILTER (status = 'error' AND uplift_segment = 'Sleeping Dogs')
               AS frustrated_users
    FROM (SELECT DISTINCT * FROM app_events) LEFT JOIN $action_segments USING (user_id)
    GROUP BY event_type
)
SELECT row_number() OVER (ORDER BY frustrated_users DESC, event_type NULLS LAST)::INT AS rank, *
FROM types
