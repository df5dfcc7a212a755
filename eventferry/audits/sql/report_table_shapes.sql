SELECT 'source_events' AS table_name, count(*) AS n_rows,
    (SELECT count(*)::INTEGER FROM (DESCRIBE source_events)) AS n_columns,
    make_timestamptz(epoch_us(max(event_time))) AS newest
FROM source_events
UNION ALL
SELECT 'source_changes', count(*), (SELECT count(*)::INTEGER FROM (DESCRIBE source_changes)), max(committed_at)
FROM source_changes
UNION ALL
SELECT 'topic_messages', count(*), (SELECT count(*)::INTEGER FROM (DESCRIBE topic_messages)), max(msg_time)
FROM topic_messages
UNION ALL
SELECT 'warehouse_events', count(*), (SELECT count(*)::INTEGER FROM (DESCRIBE warehouse_events)), max(event_time)
FROM warehouse_events
