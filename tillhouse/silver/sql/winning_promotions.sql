-- The row in force for each promotion key, valid or not.
SELECT *
FROM {{read_promotions}}
QUALIFY row_number() OVER (
    PARTITION BY upc, store, week ORDER BY load_stamp DESC, feature_desc, display_desc, geography NULLS LAST) = 1
