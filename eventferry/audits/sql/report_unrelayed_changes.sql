WITH steps AS (
    SELECT change_type, committed_at,
        event_id IS DISTINCT FROM lag(event_id) OVER along AS n_event_id,
        name IS DISTINCT FROM lag(name) OVER along AS n_name,
        event_name IS DISTINCT FROM lag(event_name) OVER along AS n_event_name,
        category IS DISTINCT FROM lag(category) OVER along AS n_category,
        item_id IS DISTINCT FROM lag(item_id) OVER along AS n_item_id,
        item_quantity IS DISTINCT FROM lag(item_quantity) OVER along AS n_item_quantity,
        event_time IS DISTINCT FROM lag(event_time) OVER along AS n_event_time
    FROM (
        FROM source_events
        UNION ALL BY NAME
        FROM source_changes WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')
    )
    WINDOW along AS (PARTITION BY row_seq ORDER BY change_id NULLS FIRST)
)
SELECT make_timestamp(epoch_us(committed_at))::DATE AS commit_date,
    count(*) FILTER (change_type = 'DELETE') AS n_deletes,
    count(*) FILTER (change_type = 'UPDATE') AS n_updates,
    count_if(COLUMNS('^n_') AND change_type = 'UPDATE')::BIGINT
FROM steps WHERE change_type IN ('UPDATE', 'DELETE')
GROUP BY 1
