SELECT *, CASE
    WHEN coalesce(event_id, '') = '' THEN 'untraceable'
    WHEN event_id IN (SELECT event_id FROM warehouse_events) THEN 'delivered'
    WHEN event_id IN (SELECT event_id FROM topic_events) THEN 'pending'
    ELSE 'lost' END AS delivery
FROM source_events
