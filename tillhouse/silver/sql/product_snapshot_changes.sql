WITH loads AS (
    SELECT load_stamp, row_number() OVER (ORDER BY load_stamp) AS load_no
    FROM (SELECT DISTINCT load_stamp FROM raw_products)
),
listed AS (SELECT * FROM {{cleaned_product_loads}} JOIN loads USING (load_stamp)),
compared AS (
    SELECT coalesce(b.load_no, a.load_no + 1) AS load_no, coalesce(b.upc, a.upc) AS upc,
           CASE WHEN a.upc IS NULL THEN 'added' WHEN b.upc IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           nullif(concat_ws(',',
               CASE WHEN a.product_description <> b.product_description THEN 'product_description' END,
               CASE WHEN a.commodity <> b.commodity THEN 'commodity' END,
               CASE WHEN a.brand <> b.brand THEN 'brand' END,
               CASE WHEN a.product_size <> b.product_size THEN 'product_size' END), '') AS changed_columns
    FROM listed a FULL JOIN listed b ON a.upc = b.upc AND a.load_no + 1 = b.load_no
)
SELECT load_stamp, upc, change_type, changed_columns
FROM compared JOIN loads USING (load_no)
WHERE load_no > 1 AND (change_type <> 'changed' OR changed_columns IS NOT NULL)
