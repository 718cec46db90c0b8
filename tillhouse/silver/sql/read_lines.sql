-- Every raw till line with its text read as values, null where unreadable.
WITH digits AS (
    SELECT * REPLACE (
        nullif(regexp_extract(upc, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS upc,
        nullif(regexp_extract(household, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS household,
        nullif(regexp_extract(store, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS store,
        nullif(regexp_extract(basket, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS basket,
        nullif(regexp_extract(day, '^ *([0-9]{1,9}) *$', 1), '')::INT AS day,
        nullif(regexp_extract(time_of_transaction, '^ *([0-9]{1,4}) *$', 1), '')::INT AS time_of_transaction,
        nullif(regexp_extract(dollar_sales, '^ *(-?[0-9]{1,9}(\.[0-9]{1,2})?) *$', 1), '')::DECIMAL(12, 2)
            AS dollar_sales,
        coupon::INT AS coupon)
    FROM raw_transactions
)
SELECT * REPLACE (
           printf('%010d', upc) AS upc,
           CASE WHEN time_of_transaction < 2400 AND time_of_transaction % 100 < 60
                THEN make_timestamp(1970, 1, 1, time_of_transaction // 100, time_of_transaction % 100, 0)
           END AS time_of_transaction),
       coalesce(upc IS NOT NULL AND coupon IS NOT NULL AND geography IN (1, 2), false) AS accepted
FROM digits
