SELECT name, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS n_events,
    count(*) FILTER (event_name = 'Purchase item') AS n_purchases,
    coalesce(sum(item_quantity) FILTER (event_name = 'Purchase item'), 0)::BIGINT AS units,
    first(category ORDER BY event_time DESC, category DESC) FILTER (category IS NOT NULL) AS last_category
FROM topic_events
WHERE name IS NOT NULL AND event_time IS NOT NULL
GROUP BY name
