SELECT event_time::DATE AS event_date, count(*) AS n_source,
    count(*) FILTER (delivery = 'untraceable') AS n_untraceable,
    count(*) FILTER (delivery = 'delivered') AS n_delivered,
    count(*) FILTER (delivery = 'pending') AS n_pending,
    count(*) FILTER (delivery = 'lost') AS n_lost,
    n_lost / nullif(n_source - n_untraceable, 0) AS loss_rate
FROM source_delivery
GROUP BY 1
