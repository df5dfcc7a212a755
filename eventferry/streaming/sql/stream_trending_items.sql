WITH views AS (
    SELECT item_id, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM topic_events
    WHERE event_name IN ('Click item', 'Click item description') AND item_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id))::INTEGER AS item_rank,
    item_id, count(*) AS n_views
FROM views
GROUP BY window_start, item_id
QUALIFY item_rank <= 5
