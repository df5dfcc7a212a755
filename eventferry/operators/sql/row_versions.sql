-- Every version of each operational row, with the period in which it held.
WITH timeline AS (
    SELECT row_seq, change_id, committed_at, CASE WHEN change_type <> 'DELETE' THEN
        struct_pack(event_id, name, event_name, category, item_id, item_quantity, event_time) END AS state
    FROM (
        SELECT 'SNAPSHOT' AS change_type, * FROM source_events
        UNION ALL BY NAME
        SELECT * FROM source_changes WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')
    )
), effective AS (
    SELECT * FROM timeline
    QUALIFY to_json(state)::VARCHAR IS DISTINCT FROM
        lag(to_json(state)::VARCHAR) OVER (PARTITION BY row_seq ORDER BY change_id NULLS FIRST)
), versions AS (
    SELECT row_seq, (count(state) OVER along)::INTEGER AS version_no, committed_at AS valid_from,
        lead(committed_at) OVER along AS valid_to, state
    FROM effective
    WINDOW along AS (PARTITION BY row_seq ORDER BY change_id NULLS FIRST)
)
SELECT row_seq, version_no, valid_from, valid_to, valid_to IS NULL AS is_current, state.*
FROM versions WHERE state IS NOT NULL
