WITH before AS (SELECT coalesce(event_time::DATE::VARCHAR, 'unknown') AS day_key, * FROM source_events),
after AS (SELECT coalesce(event_time::DATE::VARCHAR, 'unknown') AS day_key, * FROM source_after_changes),
differing AS ((FROM before EXCEPT FROM after) UNION ALL (FROM after EXCEPT FROM before))
SELECT day_key,
    count(*) FILTER (NOT is_after) AS n_before,
    count(*) FILTER (is_after) AS n_after,
    coalesce(sum(item_quantity) FILTER (is_after), 0)::BIGINT AS quantity_after,
    day_key IN (SELECT day_key FROM differing) AS rewritten
FROM (SELECT *, false AS is_after FROM before UNION ALL SELECT *, true FROM after)
GROUP BY day_key
