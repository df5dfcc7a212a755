SELECT row_seq, event_name, lawful AS item_quantity, lawful IS DISTINCT FROM stored AS changed
FROM (
    SELECT row_seq, event_name, item_quantity AS stored,
        CASE WHEN event_name IS DISTINCT FROM 'Purchase_item' THEN 0
            WHEN item_quantity BETWEEN 1 AND 5 THEN item_quantity END AS lawful
    FROM source_events
)
