SELECT event_id, count(*) AS n_rows,
    count(DISTINCT (name, event_name, category, item_id, item_quantity, event_time)) AS n_versions,
    concat_ws(',',
        if(count(DISTINCT [name]) > 1, 'name', NULL),
        if(count(DISTINCT [event_name]) > 1, 'event_name', NULL),
        if(count(DISTINCT [category]) > 1, 'category', NULL),
        if(count(DISTINCT [item_id]) > 1, 'item_id', NULL),
        if(count(DISTINCT [item_quantity]) > 1, 'item_quantity', NULL),
        if(count(DISTINCT [event_time]) > 1, 'event_time', NULL)) AS differing_fields
FROM warehouse_events
WHERE event_id <> ''
GROUP BY event_id
HAVING n_rows > 1
