WITH sold AS (
    SELECT commodity, upc, ((week - 1) // 4 + 1)::INT AS period, sum(units) AS quantity,
           sum(dollar_sales) / sum(units) AS price
    FROM {{branded_lines}}
    WHERE dollar_sales > 0 AND units > 0 AND week >= 1
    GROUP BY ALL
),
links AS (
    SELECT n.commodity, n.period, count(b.upc) AS matched_products,
           sqrt(sum(n.price * b.quantity) / sum(b.price * b.quantity)
                * sum(n.price * n.quantity) FILTER (b.upc IS NOT NULL) / sum(b.price * n.quantity)) AS link
    FROM sold n LEFT JOIN sold b ON b.upc = n.upc AND b.period = n.period - 1
    GROUP BY n.commodity, n.period
)
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY commodity ORDER BY period) AS price_index
FROM links
