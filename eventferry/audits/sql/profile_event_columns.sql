WITH texts AS (
    SELECT 'source_events' AS table_name, * EXCLUDE (row_seq) FROM source_events
    UNION ALL
    SELECT 'warehouse_events', * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM warehouse_events
), names AS (
    SELECT table_name, unnest(range(1, 8)) AS column_no,
        unnest(['event_id', 'name', 'event_name', 'category', 'item_id', 'item_quantity', 'event_time']) AS column_name
    FROM (VALUES ('source_events'), ('warehouse_events')) t(table_name)
), counts AS (
    SELECT *, count(*) AS n FROM (
        SELECT table_name, unnest(range(1, 8)) AS column_no, unnest([event_id, name, event_name, category, item_id,
            item_quantity::VARCHAR, strftime(event_time, '%Y-%m-%d %H:%M:%S.%f')]) AS value
        FROM texts
    ) GROUP BY ALL
)
SELECT table_name, column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_empty,
    count(value) AS n_distinct,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counts USING (table_name, column_no)
GROUP BY ALL
