-- Every raw till line, read and filled with the means of its own load.
WITH totals AS (
    SELECT *, sum((dollar_sales * 100)::BIGINT) OVER each_load AS cents, count(dollar_sales) OVER each_load AS amounts,
           sum(units) OVER each_load // count(units) OVER each_load AS mean_units
    FROM {{read_lines}}
    WINDOW each_load AS (PARTITION BY load_stamp)
)
SELECT upc,
       coalesce(dollar_sales, (sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS dollar_sales,
       coalesce(units, mean_units)::INT AS units, time_of_transaction, geography, week,
       coalesce(household, -1) AS household, coalesce(store, -1) AS store, coalesce(basket, -1) AS basket,
       day, coupon, load_stamp, accepted
FROM totals
