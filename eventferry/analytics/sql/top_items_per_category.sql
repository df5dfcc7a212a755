WITH sales AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE AS week_start, category, item_id,
        coalesce(sum(item_quantity), 0)::BIGINT AS units, count(DISTINCT name) AS n_buyers
    FROM (SELECT DISTINCT * FROM warehouse_events)
    WHERE event_name = 'Purchase item' AND item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, category,
    (row_number() OVER (PARTITION BY week_start, category ORDER BY units DESC, item_id))::INTEGER AS item_rank,
    item_id, units, n_buyers
FROM sales
QUALIFY item_rank <= 10
