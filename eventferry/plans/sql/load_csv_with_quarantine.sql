SELECT file_id, line_no, reason, line_text AS raw_line FROM export_records WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT file_id, line_no, event_id, name, event_name, category, item_id, item_quantity, event_time
FROM export_records WHERE reason IS NULL
