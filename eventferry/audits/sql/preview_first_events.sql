SELECT (row_number() OVER (ORDER BY event_time NULLS LAST, row_seq))::INTEGER AS row_no, *
FROM source_events
QUALIFY row_no <= 5
