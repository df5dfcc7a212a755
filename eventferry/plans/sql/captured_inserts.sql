SELECT change_id, event_id, name, event_name, category, item_id, item_quantity, event_time
FROM source_changes WHERE change_type = 'INSERT'
