-- CSV records with their typed fields and the first reason for which they are bad.
SELECT file_id, line_no, line_text,
    nullif(fields[list_position(names, 'event_id')], '') AS event_id,
    nullif(fields[list_position(names, 'name')], '') AS name,
    nullif(fields[list_position(names, 'event_name')], '') AS event_name,
    nullif(fields[list_position(names, 'category')], '') AS category,
    nullif(fields[list_position(names, 'item_id')], '') AS item_id,
    nullif(fields[list_position(names, 'item_quantity')], '') AS quantity_text,
    nullif(fields[list_position(names, 'event_time')], '') AS time_text,
    CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+')
        THEN try_cast(quantity_text AS INTEGER) END AS item_quantity,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND time_text NOT LIKE '0000%' THEN try_cast(time_text AS TIMESTAMP) END AS event_time,
    CASE
        WHEN names IS NULL OR list_unique(names) < len(names) OR NOT list_has_all(
            ['event_id', 'name', 'event_name', 'category', 'item_id', 'item_quantity', 'event_time'], names)
            THEN 'header'
        WHEN fields IS NULL OR len(fields) <> len(names) THEN 'shape'
        WHEN quantity_text IS NOT NULL AND item_quantity IS NULL THEN 'quantity'
        WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'time'
    END AS reason
FROM (SELECT *, list_transform(header, lambda name: lower(name)) AS names FROM export_fields WHERE NOT is_header)
