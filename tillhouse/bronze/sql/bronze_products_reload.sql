SELECT * EXCLUDE (load_stamp), 'full_load_' || load_stamp AS batch_name
FROM raw_products
