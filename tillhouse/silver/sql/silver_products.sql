SELECT * EXCLUDE (load_stamp)
FROM {{cleaned_product_loads}}
QUALIFY load_stamp = max(load_stamp) OVER (PARTITION BY upc)
