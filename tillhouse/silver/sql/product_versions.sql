-- The loads in which a product first appears or differs from its previous listing.
SELECT *
FROM {{cleaned_product_loads}}
QUALIFY [product_description, commodity, brand, product_size] IS DISTINCT FROM
        lag([product_description, commodity, brand, product_size]) OVER (PARTITION BY upc ORDER BY load_stamp)
