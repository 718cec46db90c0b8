WITH lines AS (SELECT * FROM {{branded_lines}} WHERE household <> -1)
SELECT commodity, brand, count(DISTINCT household) AS buyers,
       buyers / (SELECT count(DISTINCT household) FROM lines) AS penetration,
       sum(dollar_sales)::DOUBLE / buyers AS sales_per_buyer
FROM lines
GROUP BY commodity, ROLLUP (brand)
