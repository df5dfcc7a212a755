WITH true_times AS (
    SELECT event_id, min(event_time) AS true_time FROM source_as_warehouse
    WHERE event_id <> '' GROUP BY event_id HAVING count(DISTINCT event_time) = 1
), judged AS (
    SELECT *, true_time IS NOT NULL AND (event_time IS NULL OR event_time <> true_time
        AND epoch_us(event_time) = epoch_us(true_time) - (epoch_us(true_time) % 1000 + 1000) % 1000) AS repaired
    FROM warehouse_events LEFT JOIN true_times USING (event_id)
)
SELECT * EXCLUDE (true_time) REPLACE (if(repaired, true_time, event_time) AS event_time) FROM judged
