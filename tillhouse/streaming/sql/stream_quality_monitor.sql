SELECT load_stamp, coalesce(store, -1) AS store, count(*) AS row_count, count(*) FILTER (NOT accepted) AS rejected_rows,
       count(*) - count(dollar_sales) AS missing_amounts, count(*) - count(household) AS missing_households,
       count(*) - count(time_of_transaction) AS missing_times, rejected_rows / row_count AS rejected_share
FROM {{read_lines}}
GROUP BY 1, 2
