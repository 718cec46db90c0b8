WITH winners AS (
    SELECT *
    FROM {{read_promotions}}
    QUALIFY row_number() OVER (
        PARTITION BY upc, store, week, load_stamp ORDER BY feature_desc, display_desc, geography NULLS LAST) = 1
)
SELECT * EXCLUDE (load_stamp), min(load_stamp) OVER each_key AS inserted_stamp, load_stamp AS updated_stamp
FROM winners
WHERE week BETWEEN 1 AND 104 AND geography IN (1, 2)
WINDOW each_key AS (PARTITION BY upc, store, week)
QUALIFY load_stamp = max(load_stamp) OVER each_key
