WITH counts AS (
    SELECT * EXCLUDE (in_source), count(*) FILTER (in_source) AS ours, count(*) FILTER (NOT in_source) AS theirs
    FROM (
        SELECT * EXCLUDE (row_seq), true AS in_source FROM source_as_warehouse
        UNION ALL
        SELECT *, false FROM warehouse_events
    )
    WHERE event_time IS NULL OR event_time < '2024-02-12 00:00:00+00'
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, sum(ours)::BIGINT AS n_source,
    sum(theirs)::BIGINT AS n_warehouse, bool_and(ours = theirs) AS agree
FROM counts GROUP BY 1
