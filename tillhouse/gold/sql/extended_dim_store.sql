-- The store dimension of the earlier loads, extended by the members of the whole table.
WITH run_1 AS (WITH raw_transactions AS {{earlier_transactions}} SELECT * FROM {{dim_store}})
SELECT *, 1 AS added_in_run FROM run_1
UNION ALL
SELECT * REPLACE ((SELECT count(*) FROM run_1) + row_number() OVER (ORDER BY store) AS store_key), 2
FROM {{dim_store}} ANTI JOIN run_1 USING (store)
