SELECT source_name, length(upc)::INT AS upc_length, count(*) AS row_count, count(DISTINCT upc) AS distinct_codes,
       count(*) FILTER (NOT regexp_full_match(coalesce(trim(upc, ' '), ''), '[0-9]{1,18}')) AS non_numeric_rows,
       upc_length IS DISTINCT FROM 10 AS wrong_length
FROM (
    SELECT 'transactions' AS source_name, upc FROM raw_transactions
    UNION ALL SELECT 'products', upc::VARCHAR FROM raw_products
    UNION ALL SELECT 'promotions', upc FROM raw_promotions
)
GROUP BY source_name, upc_length
