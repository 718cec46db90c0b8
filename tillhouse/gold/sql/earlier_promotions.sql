SELECT * FROM main.raw_promotions WHERE load_stamp < (SELECT max(load_stamp) FROM main.raw_promotions)
