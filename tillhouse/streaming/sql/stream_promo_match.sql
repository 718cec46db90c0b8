SELECT upc, store, week, count(*) AS line_count, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(dollar_sales), 0)::DECIMAL(22, 2) AS dollar_sales
FROM {{stream_silver_transactions}}
SEMI JOIN (SELECT * FROM {{read_promotions}} WHERE week BETWEEN 1 AND 104 AND geography IN (1, 2))
    USING (upc, store, week)
GROUP BY upc, store, week
