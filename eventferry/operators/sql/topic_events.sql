-- The event that each message carries, in warehouse form.
SELECT partition_id, msg_offset, msg_time, msg_value, is_utf8, object,
    member_text[list_position(member_keys, 'channel')] AS channel,
    member_json[list_position(member_keys, 'item_quantity')] AS quantity_json,
    member_text[list_position(member_keys, 'event_time')] AS time_text,
    member_text[list_position(member_keys, 'event_id')] AS event_id,
    member_text[list_position(member_keys, 'name')] AS name,
    member_text[list_position(member_keys, 'event_name')] AS sent_label,
    replace(sent_label, '_', ' ') AS event_name,
    member_text[list_position(member_keys, 'category')] AS category,
    member_text[list_position(member_keys, 'item_id')] AS item_id,
    CASE WHEN regexp_full_match(quantity_json, '-?\d+')
        THEN try_cast(quantity_json AS INTEGER)::BIGINT END AS item_quantity,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND time_text NOT LIKE '0000%' THEN try_cast(time_text || '+00' AS TIMESTAMPTZ) END AS event_time
FROM topic_payloads
