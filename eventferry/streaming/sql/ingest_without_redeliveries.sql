WITH parsed AS (SELECT event_id, name, event_name, category, item_id, item_quantity, event_time FROM topic_events)
SELECT DISTINCT * FROM parsed WHERE event_id <> ''
UNION ALL
SELECT * FROM parsed WHERE coalesce(event_id, '') = ''
