WITH lines AS (
    SELECT upc, store, (week + 12) // 13 AS quarter_no, dollar_sales
    FROM {{silver_transactions}}
    WHERE dollar_sales > 0 AND store <> -1 AND week BETWEEN 1 AND 104
),
active AS (
    SELECT store, quarter_no, sum(dollar_sales) AS store_sales, count(*) OVER each_quarter AS active_stores,
           sum(sum(dollar_sales)) OVER each_quarter AS chain_sales
    FROM lines
    GROUP BY store, quarter_no
    WINDOW each_quarter AS (PARTITION BY quarter_no)
)
SELECT upc, quarter_no, count(*) AS stores, count(*) / active_stores AS numeric_distribution,
       sum(store_sales)::DOUBLE / chain_sales AS weighted_distribution
FROM (SELECT DISTINCT upc, store, quarter_no FROM lines) JOIN active USING (store, quarter_no)
GROUP BY upc, quarter_no, active_stores, chain_sales
