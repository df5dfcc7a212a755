SELECT row_seq, strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') AS in_export,
    regexp_replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '\.?0+$', '') AS in_message
FROM source_events
