SELECT * FROM main.raw_products WHERE load_stamp < (SELECT max(load_stamp) FROM main.raw_products)
