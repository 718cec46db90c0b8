-- Sales per product, store and week.
SELECT upc, store, week, count(*) AS line_count, sum(units) AS units, sum(dollar_sales) AS dollar_sales
FROM {{silver_transactions}}
GROUP BY upc, store, week
