SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, category, event_name,
    count(*) AS n_events, coalesce(sum(item_quantity), 0)::BIGINT AS total_quantity
FROM topic_events
WHERE event_time IS NOT NULL
GROUP BY ALL
