WITH compared AS (
    SELECT 'dim_product' AS dim_name, s.product_key AS surrogate_key,
           unnest(['product_description', 'commodity', 'brand', 'product_size']) AS attribute,
           unnest([s.product_description, s.commodity, s.brand, s.product_size]) AS stored_value,
           unnest([c.product_description, c.commodity, c.brand, c.product_size]) AS current_value
    FROM {{extended_dim_product}} s LEFT JOIN {{dim_product}} c USING (upc)
    UNION ALL
    SELECT 'dim_household', s.household_key, 'geography', s.geography::VARCHAR, c.geography::VARCHAR
    FROM {{extended_dim_household}} s LEFT JOIN {{dim_household}} c USING (household)
    UNION ALL
    SELECT 'dim_store', s.store_key, 'geography', s.geography::VARCHAR, c.geography::VARCHAR
    FROM {{extended_dim_store}} s LEFT JOIN {{dim_store}} c USING (store)
    UNION ALL
    SELECT 'dim_trade', s.trade_key, unnest(['feature_desc', 'display_desc', 'geography']),
           unnest([s.feature_desc, s.display_desc, s.geography::VARCHAR]),
           unnest([c.feature_desc, c.display_desc, c.geography::VARCHAR])
    FROM {{extended_dim_trade}} s
    LEFT JOIN {{dim_trade}} c
        ON s.upc IS NOT DISTINCT FROM c.upc AND s.store IS NOT DISTINCT FROM c.store AND s.week = c.week
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM current_value
