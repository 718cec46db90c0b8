WITH products AS {{silver_products}}, promotions AS {{silver_promotions}}
SELECT column_name, column_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM (
    SELECT 'commodity' AS column_name, commodity AS column_value FROM products
    UNION ALL SELECT 'product_size_standardized', product_size_standardized FROM products
    UNION ALL SELECT 'feature_desc', feature_desc FROM promotions
    UNION ALL SELECT 'display_desc', display_desc FROM promotions
)
GROUP BY column_name, column_value
