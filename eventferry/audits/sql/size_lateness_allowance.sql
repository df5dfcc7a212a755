WITH delays AS (
    SELECT max(epoch_us(event_time)) OVER (PARTITION BY partition_id ORDER BY msg_offset)
        - epoch_us(event_time) AS micros
    FROM topic_events WHERE event_time IS NOT NULL
)
SELECT *, n_late / nullif(n_events, 0) AS late_share
FROM (
    SELECT allowance_seconds, (SELECT count(*) FROM delays) AS n_events,
        (SELECT count(*) FROM delays WHERE micros > allowance_seconds::BIGINT * 1000000) AS n_late
    FROM (SELECT unnest([0, 60, 600, 3600, 21600, 86400]) AS allowance_seconds)
)
