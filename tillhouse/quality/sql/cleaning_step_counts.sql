WITH lines AS (SELECT DISTINCT * EXCLUDE (read_amount) FROM {{filled_lines}}),
winners AS {{winning_promotions}},
steps (source_name, step_no, step_name, rows_out) AS (
    SELECT 'transactions', 0, 'raw', count(*) FROM raw_transactions
    UNION ALL SELECT 'transactions', 1, 'duplicates', count(*) FROM lines
    UNION ALL SELECT 'transactions', 2, 'upc', count(upc) FROM lines
    UNION ALL SELECT 'transactions', 3, 'coupon', count(upc) FROM lines WHERE coupon IS NOT NULL
    UNION ALL SELECT 'transactions', 4, 'geography', count(*) FROM lines WHERE accepted
    UNION ALL SELECT 'products', 0, 'raw', count(*) FROM raw_products
    UNION ALL SELECT 'products', 1, 'upc', count(*) FROM raw_products WHERE upc >= 0
    UNION ALL SELECT 'products', 2, 'duplicates', count(*) FROM {{silver_products}}
    UNION ALL SELECT 'promotions', 0, 'raw', count(*) FROM raw_promotions
    UNION ALL SELECT 'promotions', 1, 'duplicates', count(*) FROM winners
    UNION ALL SELECT 'promotions', 2, 'week', count(*) FROM winners WHERE week BETWEEN 1 AND 104
    UNION ALL SELECT 'promotions', 3, 'geography', count(*) FROM {{silver_promotions}}
)
SELECT b.source_name, b.step_no, b.step_name, a.rows_out AS rows_in, b.rows_out, a.rows_out - b.rows_out AS rows_removed
FROM steps a JOIN steps b ON a.source_name = b.source_name AND a.step_no + 1 = b.step_no
