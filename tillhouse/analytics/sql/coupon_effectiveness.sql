SELECT commodity, brand, count(*) AS line_count, count(*) FILTER (coupon = 1) AS coupon_lines,
       avg(coupon) AS coupon_share,
       (avg(dollar_sales) FILTER (coupon = 1))::DOUBLE AS mean_sales_coupon,
       avg(units) FILTER (coupon = 1) AS mean_units_coupon,
       (avg(dollar_sales) FILTER (coupon = 0))::DOUBLE AS mean_sales_plain,
       avg(units) FILTER (coupon = 0) AS mean_units_plain
FROM {{branded_lines}}
GROUP BY commodity, ROLLUP (brand)
