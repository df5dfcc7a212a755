SELECT nullif(event_id, '') AS event_id, nullif(name, '') AS name, nullif(event_name, '') AS event_name,
    nullif(category, '') AS category, nullif(item_id, '') AS item_id, item_quantity::VARCHAR AS item_quantity,
    strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') AS event_time
FROM source_events
