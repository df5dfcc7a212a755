WITH counts AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'source') AS n_source,
        count(*) FILTER (side = 'warehouse') AS n_warehouse
    FROM (
        SELECT * EXCLUDE (row_seq), 'source' AS side FROM source_as_warehouse
        UNION ALL
        SELECT *, 'warehouse' FROM warehouse_events
    )
    WHERE event_time IS NULL OR event_time < '2024-02-12 00:00:00+00'
    GROUP BY ALL
)
SELECT *, CASE WHEN n_warehouse = 0 THEN 'missing' WHEN n_source = 0 THEN 'unexpected'
    WHEN n_warehouse < n_source THEN 'too_few' ELSE 'too_many' END AS finding
FROM counts WHERE n_source <> n_warehouse
