-- Every raw till line, read and filled with the means of the whole table.
WITH totals AS (
    SELECT *, sum((dollar_sales * 100)::BIGINT) OVER () AS cents, count(dollar_sales) OVER () AS amounts,
           sum(units) OVER () // count(units) OVER () AS mean_units
    FROM {{read_lines}}
)
SELECT upc,
       coalesce(dollar_sales, (sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS dollar_sales,
       coalesce(units, mean_units)::INT AS units, time_of_transaction, geography, week,
       coalesce(household, -1) AS household, coalesce(store, -1) AS store, coalesce(basket, -1) AS basket,
       day, coupon, accepted, totals.dollar_sales AS read_amount
FROM totals
