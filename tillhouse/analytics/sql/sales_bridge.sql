WITH sold AS (
    SELECT commodity, brand, upc, week <= 52 AS is_first_year, sum(dollar_sales) AS all_sales,
           sum(units) FILTER (priced) AS quantity, sum(dollar_sales) FILTER (priced) AS sales,
           sum(dollar_sales) FILTER (priced IS NOT TRUE) AS unpriced
    FROM (SELECT *, dollar_sales > 0 AND units > 0 AS priced FROM {{branded_lines}})
    WHERE week BETWEEN 1 AND 104
    GROUP BY ALL
)
SELECT commodity, brand,
       coalesce(sum(a.all_sales), 0)::DECIMAL(22, 2) AS sales_year_1,
       coalesce(sum(a.sales / a.quantity * b.quantity - a.sales), 0) AS volume_effect,
       coalesce(sum(b.sales - a.sales / a.quantity * b.quantity), 0) AS price_effect,
       coalesce(sum(b.sales) FILTER (a.sales IS NULL), 0)::DECIMAL(22, 2) AS new_products,
       coalesce(sum(-a.sales) FILTER (b.sales IS NULL), 0)::DECIMAL(22, 2) AS lost_products,
       (coalesce(sum(b.unpriced), 0) - coalesce(sum(a.unpriced), 0))::DECIMAL(22, 2) AS unpriced_effect,
       coalesce(sum(b.all_sales), 0)::DECIMAL(22, 2) AS sales_year_2
FROM (SELECT * FROM sold WHERE is_first_year) a
FULL JOIN (SELECT * FROM sold WHERE NOT is_first_year) b USING (commodity, brand, upc)
GROUP BY commodity, brand
