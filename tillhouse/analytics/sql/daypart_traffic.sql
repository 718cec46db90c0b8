SELECT store, CASE WHEN day % 7 = 0 THEN 7 ELSE day % 7 END AS day_of_week,
       hour(time_of_transaction)::INT AS hour_of_day,
       count(DISTINCT nullif(basket, -1)) AS baskets, count(*) AS line_count,
       sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales,
       count(*) / sum(count(*)) OVER (PARTITION BY store) AS line_share
FROM {{silver_transactions}}
WHERE store <> -1 AND day IS NOT NULL AND time_of_transaction IS NOT NULL
GROUP BY 1, 2, 3
