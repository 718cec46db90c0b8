SELECT day, store, count(*) AS line_count, count(*) FILTER (coupon = 1) AS coupon_lines,
       coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(dollar_sales), 0)::DECIMAL(22, 2) AS dollar_sales
FROM {{stream_silver_transactions}}
WHERE day IS NOT NULL
GROUP BY day, store
