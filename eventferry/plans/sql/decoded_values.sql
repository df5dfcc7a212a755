SELECT partition_id, msg_offset, value_text, msg_value IS NOT NULL AND NOT is_utf8 AS was_altered FROM topic_texts
