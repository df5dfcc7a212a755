SELECT name, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start,
    count(DISTINCT event_id) AS n_events, count(DISTINCT item_id) AS n_items
FROM topic_events
WHERE name IS NOT NULL AND event_time IS NOT NULL AND event_id <> ''
GROUP BY ALL
HAVING n_events >= 10
