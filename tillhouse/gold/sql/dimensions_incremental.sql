SELECT 'dim_time' AS dim_name, time_key AS surrogate_key,
       concat(day, '|', week, '|', strftime(time_of_transaction, '%H:%M')) AS natural_key,
       '' AS attributes, added_in_run
FROM {{extended_dim_time}}
UNION ALL
SELECT 'dim_product', product_key, upc, concat_ws('|', product_description, commodity, brand, product_size),
       added_in_run
FROM {{extended_dim_product}}
UNION ALL
SELECT 'dim_household', household_key, household::VARCHAR, geography::VARCHAR, added_in_run
FROM {{extended_dim_household}}
UNION ALL
SELECT 'dim_store', store_key, store::VARCHAR, geography::VARCHAR, added_in_run
FROM {{extended_dim_store}}
UNION ALL
SELECT 'dim_trade', trade_key, concat(upc, '|', store, '|', week),
       concat_ws('|', feature_desc, display_desc, geography), added_in_run
FROM {{extended_dim_trade}}
