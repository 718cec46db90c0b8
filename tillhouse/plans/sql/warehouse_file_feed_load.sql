WITH parsed AS {{csv_transactions_ingest}},
checked AS (WITH raw_transactions AS (SELECT * FROM parsed WHERE status = 'ok') SELECT * FROM {{read_lines}}),
totals AS (
    SELECT sum((dollar_sales * 100)::BIGINT) AS cents, count(dollar_sales) AS amounts,
           sum(units) // count(units) AS mean_units
    FROM checked
),
cleaned AS (
    SELECT upc, time_of_transaction, geography, week, day, coupon, coalesce(units, mean_units) AS units,
           coalesce(dollar_sales, (sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)))::BIGINT * 0.01)
               AS dollar_sales,
           coalesce(household, -1) AS household, coalesce(store, -1) AS store, coalesce(basket, -1) AS basket,
           min(line_id) AS line_id
    FROM checked, totals
    WHERE accepted
    GROUP BY ALL
)
SELECT f.file_name, count(p.status) AS line_count, count(*) FILTER (p.status = 'malformed') AS malformed_lines,
       count(*) FILTER (NOT k.accepted) AS rejected_lines,
       count(*) FILTER (k.accepted AND c.line_id IS NULL) AS duplicate_lines,
       count(c.line_id) AS fact_rows, count(r.feature_desc) AS promoted_rows,
       count(DISTINCT c.household) FILTER (h.household IS NULL) AS new_households,
       coalesce(sum(c.dollar_sales), 0)::DECIMAL(22, 2) AS dollar_sales
FROM raw_csv_lines f
LEFT JOIN parsed p ON p.line_id = f.line_id
LEFT JOIN checked k ON k.line_id = f.line_id
LEFT JOIN cleaned c ON c.line_id = f.line_id
LEFT JOIN {{silver_promotions}} r ON r.upc = c.upc AND r.store = c.store AND r.week = c.week
LEFT JOIN {{dim_household}} h ON h.household = c.household
GROUP BY f.file_name
