SELECT partition_id, lag(msg_offset) OVER along + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER along - 1 AS n_missing,
    lag(msg_time) OVER along AS time_before, msg_time AS time_after
FROM topic_messages
WINDOW along AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
