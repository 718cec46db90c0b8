-- The household dimension of the earlier loads, extended by the members of the whole table.
WITH run_1 AS (WITH raw_transactions AS {{earlier_transactions}} SELECT * FROM {{dim_household}})
SELECT *, 1 AS added_in_run FROM run_1
UNION ALL
SELECT * REPLACE ((SELECT count(*) FROM run_1) + row_number() OVER (ORDER BY household) AS household_key), 2
FROM {{dim_household}} ANTI JOIN run_1 USING (household)
