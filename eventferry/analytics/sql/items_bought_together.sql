WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_buyers
    FROM (SELECT DISTINCT name, item_id FROM warehouse_events WHERE event_name = 'Purchase item')
    WHERE name IS NOT NULL AND item_id IS NOT NULL
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both, a.n_buyers AS n_a, b.n_buyers AS n_b,
    count(*) * (SELECT count(DISTINCT name) FROM bought) / (a.n_buyers * b.n_buyers) AS lift
FROM bought a JOIN bought b ON a.name = b.name AND a.item_id < b.item_id
GROUP BY 1, 2, 4, 5
HAVING n_both >= 2
