WITH observations AS (
    SELECT upc, sum(units) AS quantity,
           ((sum(dollar_sales) * 200)::BIGINT + sum(units)) // (2 * sum(units)) / 100 AS price
    FROM {{silver_transactions}}
    WHERE units > 0 AND dollar_sales > 0 AND week IS NOT NULL AND store <> -1
    GROUP BY upc, store, week
)
SELECT upc, count(*) AS observations, regr_slope(ln(quantity), ln(price)) AS elasticity,
       regr_intercept(ln(quantity), ln(price)) AS intercept
FROM observations
WHERE price > 0
GROUP BY upc
HAVING count(*) >= 10 AND count(DISTINCT price) >= 2
