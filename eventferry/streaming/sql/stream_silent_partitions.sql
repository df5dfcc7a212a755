SELECT partition_id, msg_time AS silent_from,
    lead(msg_time) OVER (PARTITION BY partition_id ORDER BY msg_time) AS silent_until
FROM (SELECT DISTINCT partition_id, msg_time FROM topic_messages)
QUALIFY coalesce(silent_until, max(msg_time) OVER ()) > silent_from + INTERVAL 1 HOUR
