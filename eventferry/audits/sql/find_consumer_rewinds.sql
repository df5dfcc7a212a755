WITH steps AS (
    SELECT commit_id, group_name, partition_id, committed_at,
        lag(next_offset) OVER (PARTITION BY group_name, partition_id ORDER BY commit_id) AS from_offset,
        next_offset AS to_offset
    FROM consumer_commits
)
SELECT *, (
    SELECT count(*) FROM topic_messages m
    WHERE m.partition_id = steps.partition_id AND msg_offset >= to_offset AND msg_offset < from_offset) AS n_reread
FROM steps WHERE to_offset < from_offset
