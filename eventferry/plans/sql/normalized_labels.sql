SELECT event_name, replace(event_name, '_', ' ') AS label, count(*) AS n_rows FROM source_events GROUP BY ALL
