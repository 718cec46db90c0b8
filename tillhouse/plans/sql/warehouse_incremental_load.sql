WITH raw_transactions AS {{transactions_after_two_extracts}},
     raw_promotions AS {{promotions_after_two_extracts}}
SELECT CASE WHEN day IS NOT NULL AND time_of_transaction IS NOT NULL THEN l.week END AS week, commodity,
       count(*) AS line_count, count(r.feature_desc) AS promoted_lines, count(DISTINCT household) AS households,
       count(DISTINCT l.store) AS stores, sum(units)::BIGINT AS units, sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
FROM {{silver_transactions}} l
LEFT JOIN {{extended_dim_product}} p USING (upc)
LEFT JOIN {{silver_promotions}} r USING (upc, store, week)
GROUP BY 1, 2
