SELECT row_seq, event_id, strlen(payload) AS payload_bytes,
    ['event_id', 'name', 'event_name', 'category', 'item_id'][list_position(sizes, list_max(sizes))] AS largest_field,
    list_max(sizes) AS largest_bytes
FROM (
    SELECT *, list_transform([event_id, name, event_name, category, item_id], lambda v: coalesce(strlen(v), 0)) AS sizes
    FROM source_json WHERE change_type = 'SNAPSHOT'
)
WHERE payload_bytes >= 8000
