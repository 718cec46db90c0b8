-- The time dimension of the earlier loads, extended by the members of the whole table.
WITH run_1 AS (WITH raw_transactions AS {{earlier_transactions}} SELECT * FROM {{dim_time}})
SELECT *, 1 AS added_in_run FROM run_1
UNION ALL
SELECT * REPLACE ((SELECT count(*) FROM run_1) + row_number() OVER (ORDER BY d.time_key) AS time_key), 2
FROM {{dim_time}} d
ANTI JOIN run_1 o ON d.day IS NOT DISTINCT FROM o.day AND d.week IS NOT DISTINCT FROM o.week
                 AND d.time_of_transaction IS NOT DISTINCT FROM o.time_of_transaction
