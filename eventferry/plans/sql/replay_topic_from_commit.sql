SELECT m.partition_id, msg_offset, value_text
FROM topic_texts m
LEFT JOIN group_positions p ON p.partition_id = m.partition_id AND group_name = 'debug_reader'
WHERE next_offset IS NULL OR msg_offset >= next_offset
