-- A strict second extract restates no earlier key, so every table is as large as if loaded in one run.
WITH raw_transactions AS {{transactions_after_two_extracts}},
     raw_promotions AS {{promotions_after_two_extracts}}
SELECT * FROM {{warehouse_initial_load}}
