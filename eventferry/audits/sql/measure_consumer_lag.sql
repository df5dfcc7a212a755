WITH reading AS (
    SELECT *, next_offset IS NULL OR msg_offset >= next_offset AS unread
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_commits)) AS group_name FROM topic_messages)
    LEFT JOIN group_positions USING (group_name, partition_id)
)
SELECT group_name, partition_id, next_offset, count(*) FILTER (unread) AS n_unread,
    coalesce(sum(octet_length(msg_value)) FILTER (unread), 0)::BIGINT AS unread_bytes,
    min(msg_time) FILTER (unread) AS oldest_unread,
    coalesce(next_offset < min(msg_offset), false) AS behind_retention
FROM reading GROUP BY 1, 2, 3
