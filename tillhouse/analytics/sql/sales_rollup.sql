SELECT (grouping(commodity) + grouping(brand) + grouping(geography))::INT AS rollup_level, commodity, brand, geography,
       count(*) AS line_count, sum(units)::BIGINT AS units, sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales,
       count(DISTINCT nullif(basket, -1)) AS baskets
FROM {{branded_lines}}
GROUP BY ROLLUP (commodity, brand, geography)
HAVING count(*) > 0
