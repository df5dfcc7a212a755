SELECT *, make_timestamp(epoch_us(event_time))::DATE AS event_date, count(*) AS n_copies
FROM warehouse_events
WHERE coalesce(event_id, name, event_name, category, item_id, item_quantity::VARCHAR, event_time::VARCHAR) IS NOT NULL
GROUP BY ALL
