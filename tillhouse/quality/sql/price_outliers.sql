WITH priced AS (
    SELECT upc, store, day, basket, units, dollar_sales,
           (((dollar_sales * 200)::BIGINT + units) // (2 * units::BIGINT) * 0.01)::DECIMAL(12, 2) AS unit_price
    FROM {{silver_transactions}}
    WHERE units > 0 AND dollar_sales > 0
),
medians AS (
    SELECT upc, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY upc
)
SELECT *
FROM priced JOIN medians USING (upc)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
