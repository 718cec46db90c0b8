WITH fact AS {{star_lines}},
lookups (key_name, found, looked_up, is_unknown, dollar_sales) AS (
    SELECT 'time_key', time_key, concat(day, '|', week, '|', time_of_transaction), false, dollar_sales FROM fact
    UNION ALL SELECT 'product_key', product_key, upc, false, dollar_sales FROM fact
    UNION ALL SELECT 'household_key', household_key, household::VARCHAR, household = -1, dollar_sales FROM fact
    UNION ALL SELECT 'store_key', store_key, store::VARCHAR, store = -1, dollar_sales FROM fact
    UNION ALL SELECT 'trade_key', trade_key, concat(upc, '|', store, '|', week), false, dollar_sales FROM fact
)
SELECT key_name, count(looked_up) AS fact_rows, count(looked_up) FILTER (found IS NULL) AS unmatched_rows,
       coalesce(sum(dollar_sales) FILTER (found IS NULL), 0)::DECIMAL(22, 2) AS unmatched_sales,
       count(DISTINCT looked_up) FILTER (found IS NULL) AS unmatched_members,
       count(*) FILTER (is_unknown) AS unknown_rows
FROM (SELECT unnest(['time_key', 'product_key', 'household_key', 'store_key', 'trade_key']) AS key_name)
LEFT JOIN lookups USING (key_name)
GROUP BY key_name
