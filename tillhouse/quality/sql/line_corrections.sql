WITH lines AS (
    SELECT DISTINCT * REPLACE (
        coalesce(household, -1) AS household, coalesce(store, -1) AS store, coalesce(basket, -1) AS basket)
    FROM {{read_lines}}
    WHERE accepted
),
sendings AS (
    SELECT day, time_of_transaction, store, household, basket, upc, load_stamp,
           sum(units)::BIGINT AS units, sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
    FROM lines
    GROUP BY ALL
)
SELECT *, lag(load_stamp) OVER history AS previous_load_stamp, lag(units) OVER history AS previous_units,
       lag(dollar_sales) OVER history AS previous_dollar_sales
FROM sendings
WINDOW history AS (PARTITION BY day, time_of_transaction, store, household, basket, upc ORDER BY load_stamp)
QUALIFY previous_load_stamp IS NOT NULL
    AND (units IS DISTINCT FROM previous_units OR dollar_sales IS DISTINCT FROM previous_dollar_sales)
