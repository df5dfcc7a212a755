SELECT row_seq, payload FROM source_json WHERE change_type = 'SNAPSHOT'
