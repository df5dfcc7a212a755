SELECT partition_id, msg_offset, value_text FROM topic_texts
