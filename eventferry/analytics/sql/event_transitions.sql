WITH steps AS (
    SELECT lag(event_name) OVER along AS from_event, event_name AS to_event,
        epoch_us(event_time) - lag(epoch_us(event_time)) OVER along AS micros
    FROM (SELECT DISTINCT name, event_time, event_name FROM warehouse_events)
    WHERE name IS NOT NULL AND event_time IS NOT NULL AND event_name IS NOT NULL
    WINDOW along AS (PARTITION BY name ORDER BY event_time, event_name)
)
SELECT from_event, to_event, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share, avg(micros) / 1e6 AS mean_seconds
FROM steps WHERE micros <= 1800000000
GROUP BY from_event, to_event
