WITH clicks AS (SELECT * FROM topic_events WHERE event_name IN ('Click item', 'Click item description'))
SELECT p.partition_id, p.msg_offset, p.name, p.item_id, p.event_time AS purchase_time,
    count(c.event_time) AS n_clicks, max(c.event_time) AS last_click_time
FROM topic_events p
LEFT JOIN clicks c ON c.name = p.name AND c.item_id = p.item_id
    AND c.event_time BETWEEN p.event_time - INTERVAL 1 HOUR AND p.event_time
WHERE p.event_name = 'Purchase item'
GROUP BY ALL
