SELECT partition_id, msg_offset, event_id, name, event_name, category, item_id, item_quantity, event_time
FROM topic_events
QUALIFY coalesce(event_id, '') = '' OR coalesce(msg_time > INTERVAL 1 HOUR + lag(msg_time) OVER (
    PARTITION BY event_id, name, event_name, category, item_id, item_quantity, event_time
    ORDER BY msg_time, partition_id, msg_offset), true)
