WITH brands AS (
    SELECT commodity, brand, sum(units * size_oz) AS ounces, sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
    FROM {{silver_transactions}} l
    JOIN {{silver_products}} p USING (upc)
    JOIN {{product_size_standardize}} s USING (product_size)
    WHERE units > 0 AND dollar_sales > 0 AND size_oz > 0
    GROUP BY commodity, brand
)
SELECT *, dollar_sales / ounces AS price_per_ounce,
       dollar_sales / ounces / (sum(dollar_sales) OVER market / sum(ounces) OVER market) AS price_index
FROM brands
WINDOW market AS (PARTITION BY commodity)
