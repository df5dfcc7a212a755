WITH numbered AS (
    SELECT *, count(*) FILTER (delivery <> 'lost') OVER (ORDER BY row_seq) AS run_no
    FROM source_delivery WHERE delivery <> 'untraceable'
)
SELECT min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq, count(*) AS n_lost,
    min(event_time) AS earliest, max(event_time) AS latest
FROM numbered WHERE delivery = 'lost'
GROUP BY run_no
HAVING n_lost >= 3
