WITH totals AS (
    SELECT store, upc, sum(units)::BIGINT AS units, sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
    FROM {{silver_transactions}}
    WHERE store <> -1
    GROUP BY store, upc
)
SELECT store, (row_number() OVER (PARTITION BY store ORDER BY dollar_sales DESC, upc))::INT AS sales_rank, upc,
       product_description, brand, units, dollar_sales
FROM totals LEFT JOIN {{silver_products}} USING (upc)
QUALIFY sales_rank <= 10
