SELECT event_time::DATE AS event_date, category, count(*) AS n_events,
    count(*) FILTER (event_name = 'Purchase_item') AS n_purchases,
    coalesce(sum(item_quantity) FILTER (event_name = 'Purchase_item'), 0)::BIGINT AS units
FROM source_after_changes
WHERE event_time IS NOT NULL
GROUP BY ALL
