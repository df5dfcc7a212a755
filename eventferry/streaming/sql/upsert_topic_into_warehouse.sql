WITH winners AS (
    SELECT event_id, name, event_name, category, item_id, item_quantity, event_time
    FROM topic_events WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT *, 'kept' AS merge_result FROM warehouse_events ANTI JOIN winners USING (event_id)
UNION ALL
SELECT *, if(event_id IN (SELECT event_id FROM warehouse_events), 'updated', 'inserted') FROM winners
