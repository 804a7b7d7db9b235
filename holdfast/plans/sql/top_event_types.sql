SELECT event_type, count(*) AS cnt
FROM app_events
GROUP BY event_type
ORDER BY cnt DESC, event_type NULLS LAST
LIMIT 15
