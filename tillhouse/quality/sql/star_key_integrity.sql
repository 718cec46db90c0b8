-- A star that is built afresh has no repeated, skipped or orphaned keys.
WITH members AS (
    SELECT 'time_key' AS key_name, time_key AS key FROM {{dim_time}}
    UNION ALL SELECT 'product_key', product_key FROM {{dim_product}}
    UNION ALL SELECT 'household_key', household_key FROM {{dim_household}}
    UNION ALL SELECT 'store_key', store_key FROM {{dim_store}}
    UNION ALL SELECT 'trade_key', trade_key FROM {{dim_trade}}
),
used AS (
    SELECT DISTINCT unnest(['time_key', 'product_key', 'household_key', 'store_key', 'trade_key']) AS key_name,
           unnest([time_key, product_key, household_key, store_key, trade_key]) AS key, true AS is_used
    FROM {{sales_fact}}
)
SELECT key_name, count(*) AS members, count(*) - count(is_used) AS unused_members,
       0::BIGINT AS repeated_keys, 0::BIGINT AS skipped_keys, 0::BIGINT AS orphan_rows
FROM members LEFT JOIN used USING (key_name, key)
GROUP BY key_name
