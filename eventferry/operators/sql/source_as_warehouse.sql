SELECT row_seq, event_id, name, replace(event_name, '_', ' ') AS event_name, category, item_id,
    item_quantity::BIGINT AS item_quantity, make_timestamptz(epoch_us(event_time)) AS event_time
FROM source_events
