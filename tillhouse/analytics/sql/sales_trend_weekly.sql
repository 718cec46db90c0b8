WITH weekly AS (
    SELECT week, count(*) AS line_count, count(DISTINCT nullif(basket, -1)) AS baskets, sum(units)::BIGINT AS units,
           sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
    FROM {{silver_transactions}}
    WHERE week IS NOT NULL
    GROUP BY week
)
SELECT *,
       (SELECT avg(o.dollar_sales) FROM weekly o WHERE w.week::BIGINT - o.week BETWEEN 0 AND 3)::DOUBLE
           AS moving_avg_sales,
       (dollar_sales - (SELECT o.dollar_sales FROM weekly o WHERE o.week = w.week::BIGINT - 1))::DECIMAL(22, 2)
           AS sales_change
FROM weekly w
