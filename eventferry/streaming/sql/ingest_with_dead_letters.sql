SELECT partition_id, msg_offset, reason FROM message_faults WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT partition_id, msg_offset, event_id, name, event_name, category, item_id, item_quantity, event_time
FROM message_faults WHERE reason IS NULL
