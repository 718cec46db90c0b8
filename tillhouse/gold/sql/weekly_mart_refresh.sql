SELECT week, store, count(*) AS line_count, count(*) FILTER (coupon = 1) AS coupon_lines, sum(units)::BIGINT AS units,
       sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales, max(load_stamp) AS newest_stamp
FROM {{silver_transactions_merge}}
GROUP BY week, store
