SELECT change_id, row_seq, committed_at, max(row_seq) OVER (ORDER BY change_id) - row_seq AS behind
FROM source_changes WHERE change_type = 'INSERT'
QUALIFY behind > 0
