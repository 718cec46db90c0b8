WITH counted AS (
    SELECT 'raw_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (load_stamp)))
    FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (load_stamp))) FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_promotions' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (load_stamp)))
    FROM raw_promotions
    UNION ALL BY NAME
    SELECT 'silver_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM {{silver_transactions}}
    UNION ALL BY NAME
    SELECT 'silver_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM {{silver_products}}
    UNION ALL BY NAME
    SELECT 'silver_promotions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM {{silver_promotions}}
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
