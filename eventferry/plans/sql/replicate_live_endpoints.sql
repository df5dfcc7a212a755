SELECT event_id, name, event_name, category, item_id, item_quantity, event_time FROM topic_events
UNION ALL
SELECT event_id, name, replace(event_name, '_', ' '), category, item_id, item_quantity,
    make_timestamptz(epoch_us(event_time))
FROM source_changes WHERE change_type = 'INSERT'
