SELECT DISTINCT name, item_id, event_time AS view_time, event_time + INTERVAL 24 HOUR AS deadline
FROM topic_events v
WHERE event_name = 'Click item description' AND name IS NOT NULL AND item_id IS NOT NULL
    AND event_time + INTERVAL 24 HOUR < (SELECT max(event_time) FROM topic_events)
    AND NOT EXISTS (
        FROM topic_events p
        WHERE p.event_name = 'Purchase item' AND p.name = v.name AND p.item_id = v.item_id
            AND p.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 24 HOUR)
