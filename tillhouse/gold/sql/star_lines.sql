-- The silver lines joined to all five dimensions.
SELECT l.* EXCLUDE (geography), time_key, product_key, household_key, store_key, trade_key, commodity, brand,
       product_size, h.geography AS household_geography, s.geography AS store_geography, feature_desc, display_desc
FROM {{hashed_lines}} l
LEFT JOIN {{dim_time}} t USING (day, week, time_of_transaction)
LEFT JOIN {{dim_product}} p USING (upc)
LEFT JOIN {{dim_household}} h USING (household)
LEFT JOIN {{dim_store}} s USING (store)
LEFT JOIN {{dim_trade}} r USING (upc, store, week)
