WITH households AS (
    SELECT household, max(max(day)) OVER () - max(day) AS recency_days, count(DISTINCT day) AS shopping_days,
           sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
    FROM {{silver_transactions}}
    WHERE household <> -1 AND day IS NOT NULL
    GROUP BY household
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY shopping_days) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY dollar_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM households
