WITH quarters AS (
    SELECT coalesce(site, store) AS site, ((week - 1) % 52 // 13 + 1)::INT AS quarter_no,
           count(DISTINCT week) FILTER (week <= 52) AS weeks_year_1,
           count(DISTINCT week) FILTER (week > 52) AS weeks_year_2,
           coalesce(sum(dollar_sales) FILTER (week <= 52), 0)::DECIMAL(22, 2) AS sales_year_1,
           coalesce(sum(dollar_sales) FILTER (week > 52), 0)::DECIMAL(22, 2) AS sales_year_2,
           least(weeks_year_1, weeks_year_2) >= 12 AND sales_year_1 > 0 AS comparable
    FROM {{silver_transactions}} LEFT JOIN {{store_successions}} USING (store)
    WHERE week BETWEEN 1 AND 104 AND store <> -1
    GROUP BY 1, 2
)
SELECT *, CASE WHEN comparable THEN sales_year_2 / sales_year_1 - 1 END AS growth,
       sum(sales_year_2) FILTER (comparable) OVER chain / sum(sales_year_1) FILTER (comparable) OVER chain - 1
           AS chain_growth
FROM quarters
WINDOW chain AS (PARTITION BY quarter_no)
