WITH latest AS (
    SELECT * FROM source_as_warehouse WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row_seq DESC) = 1
), cells AS (
    SELECT event_id, make_timestamp(epoch_us(s.event_time))::DATE AS event_date,
        unnest(['name', 'event_name', 'category', 'item_id', 'item_quantity', 'event_time']) AS field_name,
        unnest([s.name, s.event_name, s.category, s.item_id, s.item_quantity::VARCHAR, s.event_time::VARCHAR]) AS sent,
        unnest([w.name, w.event_name, w.category, w.item_id, w.item_quantity::VARCHAR, w.event_time::VARCHAR]) AS held
    FROM latest s JOIN warehouse_events w USING (event_id)
), verdicts AS (
    SELECT event_id, event_date, field_name, bool_and(sent IS DISTINCT FROM held) AS mismatched,
        count(held) = 0 AS only_nulls
    FROM cells GROUP BY ALL
)
SELECT event_date, field_name, count(*) AS n_compared, count(*) FILTER (mismatched) AS n_mismatched,
    count(*) FILTER (mismatched AND only_nulls) AS n_nulled
FROM verdicts GROUP BY ALL
