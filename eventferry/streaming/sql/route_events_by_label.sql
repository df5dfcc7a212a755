SELECT partition_id, msg_offset,
    CASE WHEN event_name IN ('Click item', 'Click item description') THEN 'browsing'
        WHEN event_name = 'Purchase item' THEN 'purchases'
        WHEN event_name = 'Review item' THEN 'reviews'
        ELSE 'other' END AS destination,
    event_id, name, event_name, category, item_id, item_quantity, event_time
FROM topic_events
