SELECT household, min(day) AS first_day, max(day) AS last_day, count(*) AS line_count,
       count(*) FILTER (coupon = 1) AS coupon_lines, coalesce(sum(dollar_sales), 0)::DECIMAL(22, 2) AS dollar_sales,
       first(store ORDER BY day DESC, time_of_transaction DESC NULLS LAST, store DESC) AS last_store
FROM {{stream_silver_transactions}}
WHERE day IS NOT NULL AND household <> -1
GROUP BY household
