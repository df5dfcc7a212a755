WITH history AS (SELECT DISTINCT * FROM warehouse_events WHERE event_name = 'Purchase item')
SELECT p.partition_id, p.msg_offset, p.name, p.item_id, p.event_time AS purchase_time,
    count(h.event_time) AS n_earlier, max(h.event_time) AS previous_purchase,
    CASE WHEN count(h.event_time) = 0 THEN 'new'
        WHEN bool_or(h.item_id = p.item_id) THEN 'repeat_item'
        ELSE 'returning' END AS buyer_kind
FROM topic_events p
LEFT JOIN history h ON h.name = p.name AND h.event_time < p.event_time
WHERE p.event_name = 'Purchase item' AND p.name IS NOT NULL AND p.event_time IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
