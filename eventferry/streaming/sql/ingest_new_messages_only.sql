SELECT partition_id, msg_offset, event_id, name, event_name, category, item_id, item_quantity, event_time
FROM topic_events
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (msg_time < '2024-02-26 00:00:00+00') OVER (PARTITION BY partition_id), true)
