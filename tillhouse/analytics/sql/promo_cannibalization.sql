WITH sold AS (
    SELECT store, week, commodity, brand, sum(units) AS units
    FROM {{branded_lines}}
    WHERE week BETWEEN 1 AND 104 AND store <> -1
    GROUP BY ALL
),
promoted AS (
    SELECT store, coalesce(commodity, 'Unknown') AS commodity, coalesce(brand, 'Unknown') AS brand, list(week) AS weeks
    FROM {{silver_promotions}} LEFT JOIN {{silver_products}} USING (upc)
    WHERE upc IS NOT NULL
    GROUP BY ALL
),
open_weeks AS (
    SELECT p.commodity, p.brand, store, week, list_contains(weeks, week) AS is_promoted,
           coalesce(sum(units) FILTER (s.commodity = p.commodity AND s.brand = p.brand), 0) AS own,
           coalesce(sum(units) FILTER (s.commodity = p.commodity AND s.brand <> p.brand), 0) AS rival,
           coalesce(sum(units) FILTER (s.commodity <> p.commodity), 0) AS other
    FROM promoted p JOIN sold s USING (store)
    GROUP BY ALL
),
usual AS (
    SELECT commodity, brand, store, avg(own) AS own, avg(rival) AS rival, avg(other) AS other
    FROM open_weeks
    WHERE NOT is_promoted
    GROUP BY ALL
)
SELECT commodity, brand, count(*) AS store_weeks,
       sum(w.own)::BIGINT AS own_units, sum(u.own) AS own_baseline,
       sum(w.rival)::BIGINT AS rival_units, sum(u.rival) AS rival_baseline,
       sum(w.other)::BIGINT AS other_units, sum(u.other) AS other_baseline
FROM open_weeks w JOIN usual u USING (commodity, brand, store)
WHERE is_promoted
GROUP BY commodity, brand
