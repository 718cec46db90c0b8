SELECT day, week, (day + 6) // 7 AS expected_week, count(*) AS line_count, count(DISTINCT nullif(store, -1)) AS stores,
       sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
FROM {{silver_transactions}}
WHERE day IS NULL OR week IS NULL OR week <> (day + 6) // 7
GROUP BY day, week
