WITH numbered AS (
    SELECT *, accepted AND row_number() OVER (
        PARTITION BY upc, dollar_sales, units, time_of_transaction, geography, week,
                     household, store, basket, day, coupon
    ) > 1 AS is_repeat
    FROM {{filled_lines}}
),
bronze AS (
    SELECT week, count(*) AS raw_rows, coalesce(sum(read_amount), 0)::DECIMAL(22, 2) AS raw_sales,
           count(*) FILTER (NOT accepted) AS rejected_rows,
           coalesce(sum(read_amount) FILTER (NOT accepted), 0)::DECIMAL(22, 2) AS rejected_sales,
           coalesce(sum(dollar_sales) FILTER (accepted AND read_amount IS NULL), 0)::DECIMAL(22, 2) AS filled_sales,
           count(*) FILTER (is_repeat) AS duplicate_rows,
           coalesce(sum(dollar_sales) FILTER (is_repeat), 0)::DECIMAL(22, 2) AS duplicate_sales
    FROM numbered
    GROUP BY week
),
fact AS (SELECT week, count(*) AS fact_rows, sum(dollar_sales) AS fact_sales FROM {{star_lines}} GROUP BY week)
SELECT b.*, coalesce(fact_rows, 0) AS fact_rows, coalesce(fact_sales, 0)::DECIMAL(22, 2) AS fact_sales
FROM bronze b LEFT JOIN fact f ON b.week IS NOT DISTINCT FROM f.week
