-- The operational table once the whole change feed has taken effect.
SELECT row_seq, event_id, name, event_name, category, item_id, item_quantity, event_time
FROM (
    SELECT 'SNAPSHOT' AS change_type, * FROM source_events
    UNION ALL BY NAME
    SELECT * FROM source_changes WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')
)
QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY change_id DESC NULLS LAST) = 1 AND change_type <> 'DELETE'
