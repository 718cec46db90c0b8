SELECT * EXCLUDE (load_stamp), min(load_stamp) OVER (PARTITION BY upc) AS inserted_stamp, load_stamp AS changed_stamp
FROM {{product_versions}}
QUALIFY load_stamp = max(load_stamp) OVER (PARTITION BY upc)
