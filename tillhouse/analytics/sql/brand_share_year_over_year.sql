WITH brands AS (
    SELECT geography, commodity, brand,
           coalesce(sum(dollar_sales) FILTER (week <= 52), 0)::DECIMAL(22, 2) AS sales_year_1,
           coalesce(sum(dollar_sales) FILTER (week > 52), 0)::DECIMAL(22, 2) AS sales_year_2
    FROM {{branded_lines}}
    WHERE week BETWEEN 1 AND 104
    GROUP BY geography, commodity, brand
)
SELECT *, sales_year_1::DOUBLE / nullif(sum(sales_year_1) OVER market, 0) AS share_year_1,
       sales_year_2::DOUBLE / nullif(sum(sales_year_2) OVER market, 0) AS share_year_2
FROM brands
WINDOW market AS (PARTITION BY geography, commodity)
