-- The product dimension of the earlier loads, extended by the members of the whole table.
WITH run_1 AS (WITH raw_products AS {{earlier_products}} SELECT * FROM {{dim_product}})
SELECT *, 1 AS added_in_run FROM run_1
UNION ALL
SELECT * REPLACE ((SELECT count(*) FROM run_1) + row_number() OVER (ORDER BY upc) AS product_key), 2
FROM {{dim_product}} ANTI JOIN run_1 USING (upc)
