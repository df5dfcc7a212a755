WITH verdicts AS (
    SELECT row_seq, event_time::DATE AS event_date,
        unnest(['event_id', 'name', 'event_name', 'category', 'item_id', 'item_quantity', 'event_time']) AS rule_name,
        unnest([
            regexp_full_match(event_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'),
            replace(name, ' ', '') <> '',
            event_name IN ('Click_item', 'Click_item_description', 'Purchase_item', 'Review_item'),
            category IN ('Food', 'Clothes', 'Eletronic', 'Game'),
            regexp_full_match(item_id, '[0-9a-f]{40}'),
            if(event_name = 'Purchase_item', item_quantity BETWEEN 1 AND 5, item_quantity = 0),
            event_time IS NOT NULL]) AS passes
    FROM source_events
)
SELECT event_date, rule_name, count(*) AS n_rows, count(*) FILTER (passes IS NOT TRUE) AS n_failed,
    min(row_seq) FILTER (passes IS NOT TRUE) AS first_row_seq
FROM verdicts GROUP BY ALL
