WITH first_fact AS (
    WITH raw_transactions AS {{earlier_transactions}},
         raw_products AS {{earlier_products}},
         raw_promotions AS {{earlier_promotions}}
    SELECT * FROM {{sales_fact}}
),
newest_lines AS (
    WITH raw_transactions AS (
        SELECT * FROM main.raw_transactions WHERE load_stamp = (SELECT max(load_stamp) FROM main.raw_transactions))
    SELECT * FROM {{hashed_lines}}
)
SELECT *, 1 AS written_in_run FROM first_fact ANTI JOIN newest_lines USING (transaction_key)
UNION ALL
SELECT transaction_key, time_key, product_key, household_key, store_key, trade_key,
       dollar_sales, units, coupon, basket, 2
FROM newest_lines
LEFT JOIN {{extended_dim_time}} t USING (day, week, time_of_transaction)
LEFT JOIN {{extended_dim_product}} p USING (upc)
LEFT JOIN {{extended_dim_household}} h USING (household)
LEFT JOIN {{extended_dim_store}} s USING (store)
LEFT JOIN {{extended_dim_trade}} r USING (upc, store, week)
