SELECT r.name, r.item_id, r.event_time AS review_time, max(p.event_time) AS purchase_time,
    count(p.event_time) > 0 AS verified
FROM warehouse_events r
LEFT JOIN (FROM warehouse_events WHERE event_name = 'Purchase item') p
    ON p.name = r.name AND p.item_id = r.item_id AND p.event_time <= r.event_time
WHERE r.event_name = 'Review item' AND r.name IS NOT NULL AND r.item_id IS NOT NULL AND r.event_time IS NOT NULL
GROUP BY 1, 2, 3
