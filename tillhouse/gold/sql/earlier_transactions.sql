SELECT * FROM main.raw_transactions WHERE load_stamp < (SELECT max(load_stamp) FROM main.raw_transactions)
