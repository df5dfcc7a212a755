SELECT group_name, partition_id, arg_max(next_offset, commit_id) AS next_offset
FROM consumer_commits
GROUP BY ALL
