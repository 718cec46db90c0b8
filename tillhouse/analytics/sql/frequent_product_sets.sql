WITH contents AS (SELECT DISTINCT basket, upc FROM {{silver_transactions}} WHERE basket <> -1),
twos AS (
    SELECT s.basket, s.upc || ',' || c.upc AS upcs, c.upc
    FROM contents s JOIN contents c ON s.basket = c.basket AND s.upc < c.upc
    QUALIFY count(*) OVER (PARTITION BY s.upc, c.upc) >= 10
),
threes AS (
    SELECT s.basket, s.upcs || ',' || c.upc AS upcs, c.upc
    FROM twos s JOIN contents c ON s.basket = c.basket AND s.upc < c.upc
    QUALIFY count(*) OVER (PARTITION BY s.upcs, c.upc) >= 10
),
fours AS (
    SELECT s.basket, s.upcs || ',' || c.upc AS upcs, c.upc
    FROM threes s JOIN contents c ON s.basket = c.basket AND s.upc < c.upc
    QUALIFY count(*) OVER (PARTITION BY s.upcs, c.upc) >= 10
)
SELECT upcs, len(string_split(upcs, ','))::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT basket) FROM contents) AS support
FROM (SELECT upcs FROM twos UNION ALL SELECT upcs FROM threes UNION ALL SELECT upcs FROM fours)
GROUP BY upcs
