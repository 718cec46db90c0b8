-- The silver lines with their commodity and brand, 'Unknown' for unlisted products.
SELECT l.*, coalesce(commodity, 'Unknown') AS commodity, coalesce(brand, 'Unknown') AS brand
FROM {{silver_transactions}} l LEFT JOIN {{silver_products}} p USING (upc)
