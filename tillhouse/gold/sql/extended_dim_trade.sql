-- The trade dimension of the earlier loads, extended by the members of the whole table.
WITH run_1 AS (WITH raw_promotions AS {{earlier_promotions}} SELECT * FROM {{dim_trade}})
SELECT *, 1 AS added_in_run FROM run_1
UNION ALL
SELECT * REPLACE ((SELECT count(*) FROM run_1) + row_number() OVER (ORDER BY d.trade_key) AS trade_key), 2
FROM {{dim_trade}} d
ANTI JOIN run_1 o ON d.upc IS NOT DISTINCT FROM o.upc AND d.store IS NOT DISTINCT FROM o.store AND d.week = o.week
