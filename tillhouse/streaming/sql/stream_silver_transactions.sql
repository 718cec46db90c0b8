SELECT DISTINCT upc, dollar_sales, units, time_of_transaction, geography, week, coalesce(household, -1) AS household,
       coalesce(store, -1) AS store, coalesce(basket, -1) AS basket, day, coupon
FROM {{read_lines}}
WHERE accepted
