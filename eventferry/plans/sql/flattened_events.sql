SELECT partition_id, msg_offset, event_id, name, sent_label AS event_name, category, item_id, item_quantity, event_time
FROM topic_events
