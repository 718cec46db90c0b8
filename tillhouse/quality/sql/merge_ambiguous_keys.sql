WITH products AS (
    SELECT DISTINCT * FROM raw_products WHERE load_stamp = (SELECT max(load_stamp) FROM raw_products)
),
promotions AS (
    WITH raw_promotions AS (
        SELECT DISTINCT * FROM main.raw_promotions WHERE load_stamp = (SELECT max(load_stamp) FROM main.raw_promotions))
    SELECT * FROM {{read_promotions}}
)
SELECT target_name, merge_key, count(*) AS source_rows
FROM (
    SELECT 'sales_fact' AS target_name, transaction_key AS merge_key FROM {{hashed_lines}}
    UNION ALL SELECT 'products', upc::VARCHAR FROM products
    UNION ALL SELECT 'promotions', upc || '-' || store || '-' || week FROM promotions
)
WHERE merge_key IS NOT NULL
GROUP BY target_name, merge_key
HAVING count(*) > 1
