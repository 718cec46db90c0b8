-- Each load of the product list, cleaned on its own.
WITH filled AS (
    SELECT upc, coalesce(product_description, 'Unknown') AS product_description,
           coalesce(commodity, 'Unknown') AS commodity, coalesce(brand, 'Unknown') AS brand,
           coalesce(product_size, 'N/A') AS product_size, load_stamp
    FROM raw_products
    WHERE upc >= 0
),
winners AS (
    SELECT *
    FROM filled
    QUALIFY row_number() OVER (
        PARTITION BY upc, load_stamp ORDER BY product_description, commodity, brand, product_size) = 1
)
SELECT printf('%010d', upc) AS upc,
       product_description.replace('SCE', 'SAUCE').replace('CHAMAPNOLA', 'CHAMPAGNOLA').replace('PMODORO', 'POMODORO')
           AS product_description,
       CASE WHEN commodity IN ('pasta', 'pasta sauce', 'syrups', 'pancake mixes') THEN commodity ELSE 'Unknown' END
           AS commodity,
       brand, product_size, product_size_standardized, load_stamp
FROM winners JOIN {{product_size_standardize}} USING (product_size)
