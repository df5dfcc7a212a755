-- Operational rows and inserts with the JSON that is sent for them.
SELECT *, json_object(
    'event_id', event_id, 'name', name, 'event_name', event_name, 'category', category, 'item_id', item_id,
    'item_quantity', item_quantity, 'event_time', replace(event_time::VARCHAR, ' ', 'T'))::VARCHAR AS payload
FROM (
    SELECT 'SNAPSHOT' AS change_type, * FROM source_events
    UNION ALL BY NAME
    SELECT * FROM source_changes WHERE change_type = 'INSERT'
)
