WITH journeys AS (
    SELECT category,
        min(event_time) FILTER (event_name = 'Click item') AS clicked,
        list(event_time) FILTER (event_name = 'Click item description') AS descriptions,
        list(event_time) FILTER (event_name = 'Purchase item') AS purchases,
        list(event_time) FILTER (event_name = 'Review item') AS reviews
    FROM warehouse_events
    WHERE name IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY name, item_id, category
), second_stage AS (SELECT *, list_min(list_filter(descriptions, lambda t: t >= clicked)) AS described FROM journeys),
third_stage AS (SELECT *, list_min(list_filter(purchases, lambda t: t >= described)) AS purchased FROM second_stage),
fourth_stage AS (SELECT *, list_min(list_filter(reviews, lambda t: t >= purchased)) AS reviewed FROM third_stage)
SELECT category, count(*) AS n_clicked, count(described) AS n_described, count(purchased) AS n_purchased,
    count(reviewed) AS n_reviewed, n_purchased / n_clicked AS purchase_rate
FROM fourth_stage WHERE clicked IS NOT NULL
GROUP BY category
