WITH RECURSIVE bought AS (
    SELECT DISTINCT name, item_id FROM warehouse_events
    WHERE event_name = 'Purchase item' AND name IS NOT NULL AND item_id IS NOT NULL
), links AS (
    SELECT a.item_id AS here, b.item_id AS there
    FROM bought a JOIN bought b ON a.name = b.name AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 3
), reach AS (
    SELECT item_id, item_id AS reached FROM bought
    UNION
    SELECT item_id, there FROM reach JOIN links ON here = reached
)
SELECT item_id, min(reached) AS group_item, count(*) AS group_size FROM reach GROUP BY item_id
