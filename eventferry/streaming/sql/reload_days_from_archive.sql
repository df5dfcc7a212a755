SELECT * FROM warehouse_events WHERE event_time IS NULL OR event_time::DATE NOT BETWEEN '2024-02-09' AND '2024-02-11'
UNION ALL
SELECT event_id, name, event_name, category, item_id, item_quantity, event_time
FROM topic_events WHERE event_time::DATE BETWEEN '2024-02-09' AND '2024-02-11'
