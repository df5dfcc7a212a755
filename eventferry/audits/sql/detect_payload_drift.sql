WITH objects AS (
    SELECT *, ['event_id', 'name', 'event_name', 'category', 'item_id', 'item_quantity', 'event_time'] AS declared
    FROM topic_payloads WHERE object IS NOT NULL
), members AS (
    SELECT *, member_json[list_position(member_keys, field_name)] AS token
    FROM (SELECT *, unnest(list_distinct(member_keys || declared)) AS field_name FROM objects)
), typed AS (
    SELECT field_name, msg_time, list_contains(declared, field_name) AS is_declared,
        CASE WHEN token IS NULL THEN 'absent' WHEN token = 'null' THEN 'null'
            WHEN token IN ('true', 'false') THEN 'boolean' WHEN token LIKE '"%' THEN 'string'
            WHEN token LIKE '[%' THEN 'array' WHEN token LIKE '{%' THEN 'object'
            WHEN regexp_full_match(token, '-?\d+') THEN 'integer' ELSE 'float' END AS json_type
    FROM members
)
SELECT field_name, json_type, count(*) AS n_messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    is_declared AND json_type IN ('null', if(field_name = 'item_quantity', 'integer', 'string')) AS expected
FROM typed GROUP BY field_name, json_type, is_declared
