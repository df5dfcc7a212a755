SELECT partition_id, msg_offset, object IS NOT NULL AS is_object, event_id, name, sent_label AS event_name,
    category, item_id, quantity_json IS NOT NULL AS has_quantity, time_text
FROM topic_events
