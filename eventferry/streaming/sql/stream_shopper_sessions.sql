WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY name ORDER BY event_time) AS gap
    FROM topic_events WHERE name IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY name ORDER BY event_time) AS session_no FROM gaps
)
SELECT name, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events,
    count(*) FILTER (event_name = 'Purchase item') AS n_purchases,
    coalesce(sum(item_quantity) FILTER (event_name = 'Purchase item'), 0)::BIGINT AS units
FROM numbered
GROUP BY name, session_no
