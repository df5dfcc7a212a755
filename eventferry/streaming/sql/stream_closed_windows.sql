-- Holds when the topic is read as one batch, in which no event is behind the watermark.
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, category, count(*) AS n_events
FROM topic_events
GROUP BY 1, 2
HAVING window_start + INTERVAL 70 MINUTE <= (SELECT max(event_time) FROM topic_events)
