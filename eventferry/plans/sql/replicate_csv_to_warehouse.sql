SELECT * REPLACE (
    replace(event_name, '_', ' ') AS event_name,
    item_quantity::BIGINT AS item_quantity,
    make_timestamptz(epoch_us(event_time)) AS event_time)
FROM loaded_records
