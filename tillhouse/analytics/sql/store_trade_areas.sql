WITH RECURSIVE visits AS (SELECT DISTINCT household, store FROM {{silver_transactions}} WHERE store <> -1),
cards AS (SELECT * FROM visits WHERE household <> -1 QUALIFY count(*) OVER (PARTITION BY household) <= 20),
links AS (
    SELECT a.store, b.store AS neighbour
    FROM cards a JOIN cards b ON a.household = b.household AND a.store <> b.store
    GROUP BY a.store, b.store
    HAVING count(*) >= 3
),
reach (store, other) AS (
    SELECT DISTINCT store, store FROM visits
    UNION
    SELECT r.store, l.neighbour FROM reach r JOIN links l ON l.store = r.other
)
SELECT store, min(other) AS area_id, count(*) AS area_stores,
       (SELECT count(*) FROM links l WHERE l.store = r.store) AS linked_stores
FROM reach r
GROUP BY store
