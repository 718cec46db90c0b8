SELECT 'silver_transactions' AS table_name, count(*) AS row_count, sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
FROM {{silver_transactions}}
UNION ALL SELECT 'sales_fact', count(*), sum(dollar_sales)::DECIMAL(22, 2) FROM {{sales_fact}}
UNION ALL SELECT 'bronze_transactions', count(*), NULL FROM raw_transactions
UNION ALL SELECT 'bronze_products', count(*), NULL FROM raw_products
UNION ALL SELECT 'bronze_promotions', count(*), NULL FROM raw_promotions
UNION ALL SELECT 'silver_products', count(*), NULL FROM {{silver_products}}
UNION ALL SELECT 'silver_promotions', count(*), NULL FROM {{silver_promotions}}
UNION ALL SELECT 'dim_time', count(*), NULL FROM {{dim_time}}
UNION ALL SELECT 'dim_product', count(*), NULL FROM {{dim_product}}
UNION ALL SELECT 'dim_household', count(*), NULL FROM {{dim_household}}
UNION ALL SELECT 'dim_store', count(*), NULL FROM {{dim_store}}
UNION ALL SELECT 'dim_trade', count(*), NULL FROM {{dim_trade}}
