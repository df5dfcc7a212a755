-- The records of each file before its first bad one.
SELECT event_id, name, event_name, category, item_id, item_quantity, event_time
FROM export_records
QUALIFY count(reason) OVER (PARTITION BY file_id ORDER BY line_no) = 0
