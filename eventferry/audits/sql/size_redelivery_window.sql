WITH repeated AS (
    SELECT epoch_us(max(msg_time)) - epoch_us(min(msg_time)) AS micros
    FROM topic_events WHERE event_id <> ''
    GROUP BY event_id, name, event_name, category, item_id, item_quantity, event_time
    HAVING count(*) > 1
)
SELECT window_seconds, (SELECT count(*) FROM repeated) AS n_redelivered,
    (SELECT count(*) FROM repeated WHERE micros > window_seconds::BIGINT * 1000000) AS n_missed
FROM (SELECT unnest([1, 60, 3600, 21600, 86400, 172800]) AS window_seconds)
