SELECT 'key' AS msg_key, payload AS msg_value FROM source_json WHERE change_type = 'SNAPSHOT'
