WITH per_key AS (
    SELECT partition_id, msg_key, count(*) AS n, sum(octet_length(msg_value)) AS n_bytes
    FROM topic_messages GROUP BY ALL
)
SELECT partition_id, sum(n)::BIGINT AS n_messages, coalesce(sum(n_bytes), 0)::BIGINT AS value_bytes,
    sum(n) / avg(sum(n)) OVER () AS load_ratio, count(msg_key) AS n_keys,
    coalesce(sum(n) FILTER (msg_key IS NULL), 0)::BIGINT AS n_null_keys,
    decode(first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL)) AS top_key,
    coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages
FROM per_key GROUP BY partition_id
