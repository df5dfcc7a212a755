SELECT ['day_category', 'day', 'category', 'all'][1 + grouping(event_date, category)] AS grain, event_date, category,
    count(*) AS n_events, count(DISTINCT name) AS n_shoppers,
    count(*) FILTER (event_name = 'Purchase item') AS n_purchases,
    coalesce(sum(item_quantity) FILTER (event_name = 'Purchase item'), 0)::BIGINT AS units
FROM (
    SELECT DISTINCT *, make_timestamp(epoch_us(event_time))::DATE AS event_date
    FROM warehouse_events WHERE event_time IS NOT NULL
)
GROUP BY CUBE (event_date, category)
HAVING n_events > 0
