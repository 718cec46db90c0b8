WITH contents AS (
    SELECT basket, commodity, brand, count(*) OVER (PARTITION BY commodity, brand) AS item_baskets
    FROM {{branded_lines}}
    WHERE basket <> -1
    GROUP BY basket, commodity, brand
)
SELECT a.commodity AS commodity_a, a.brand AS brand_a, b.commodity AS commodity_b, b.brand AS brand_b,
       count(*) AS baskets, count(*) / a.item_baskets AS confidence,
       confidence / (b.item_baskets / (SELECT count(DISTINCT basket) FROM contents)) AS lift
FROM contents a JOIN contents b ON a.basket = b.basket AND a.commodity < b.commodity
GROUP BY a.commodity, a.brand, b.commodity, b.brand, a.item_baskets, b.item_baskets
HAVING count(*) >= 5
