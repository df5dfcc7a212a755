SELECT * FROM warehouse_events
UNION ALL
SELECT event_id, name, event_name, category, item_id, item_quantity, event_time
FROM topic_events e
LEFT JOIN group_positions p ON p.partition_id = e.partition_id AND group_name = 'warehouse_loader'
WHERE next_offset IS NULL OR msg_offset >= next_offset
