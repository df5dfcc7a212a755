-- Events with the first reason for which validation rejects their message.
SELECT *, CASE
    WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
    WHEN NOT is_utf8 THEN 'encoding'
    WHEN object IS NULL THEN 'not_object'
    WHEN quantity_json <> 'null' AND item_quantity IS NULL THEN 'quantity'
    WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'time'
    WHEN coalesce(event_id, '') = '' THEN 'no_event_id' END AS reason
FROM topic_events
