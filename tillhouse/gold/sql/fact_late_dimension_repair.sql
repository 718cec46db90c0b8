SELECT transaction_key, dollar_sales, product_key, trade_key,
       coalesce(p.added_in_run = 2, false) AS product_repaired, coalesce(r.added_in_run = 2, false) AS trade_repaired
FROM {{hashed_lines}} l
LEFT JOIN {{extended_dim_product}} p USING (upc)
LEFT JOIN {{extended_dim_trade}} r USING (upc, store, week)
WHERE p.added_in_run = 2 OR r.added_in_run = 2
