SELECT partition_id, msg_offset, time_text, event_time,
    CASE WHEN length(time_text) = 19 AND time_text[11] = ' ' THEN event_time END AS strict_time
FROM topic_events
