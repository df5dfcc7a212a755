SELECT partition_id, msg_offset, msg_time, value_text FROM topic_texts
