SELECT row_seq, coalesce(event_id, 'key') AS msg_key, strlen(msg_key) + strlen(payload) AS n_bytes
FROM source_json WHERE change_type = 'SNAPSHOT'
