SELECT event_id, name, event_name, category, item_id, item_quantity, event_time FROM topic_events
