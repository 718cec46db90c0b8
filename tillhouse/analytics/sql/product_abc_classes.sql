WITH sales AS (
    SELECT upc, commodity, coalesce(sum(dollar_sales), 0)::DECIMAL(22, 2) AS dollar_sales
    FROM {{silver_products}} p LEFT JOIN {{silver_transactions}} l USING (upc)
    GROUP BY upc, commodity
),
ranked AS (
    SELECT upc, sum(dollar_sales) OVER (PARTITION BY commodity ORDER BY dollar_sales DESC, upc) AS so_far,
           sum(dollar_sales) OVER (PARTITION BY commodity) AS total
    FROM sales
    WHERE dollar_sales > 0
)
SELECT upc, commodity, dollar_sales, so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN 100 * (so_far - dollar_sales) < 80 * total THEN 'A'
            WHEN 100 * (so_far - dollar_sales) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM sales LEFT JOIN ranked USING (upc)
