WITH transactions AS (SELECT DISTINCT * FROM {{filled_line_loads}}),
products AS (
    SELECT * EXCLUDE (product_size_standardized), true AS accepted FROM {{cleaned_product_loads}}
    UNION ALL BY NAME
    SELECT load_stamp, false AS accepted FROM raw_products WHERE (upc >= 0) IS NOT TRUE
),
promotions AS (
    SELECT *, coalesce(week BETWEEN 1 AND 104 AND geography IN (1, 2), false) AS accepted
    FROM {{read_promotions}}
    QUALIFY row_number() OVER (
        PARTITION BY upc, store, week, load_stamp ORDER BY feature_desc, display_desc, geography NULLS LAST) = 1
),
keyed (source_name, load_stamp, accepted, key) AS (
    SELECT 'transactions', load_stamp, accepted, (day, time_of_transaction, store, household, basket, upc)::VARCHAR
    FROM transactions
    UNION ALL SELECT 'products', load_stamp, accepted, upc FROM products
    UNION ALL SELECT 'promotions', load_stamp, accepted, (upc, store, week)::VARCHAR FROM promotions
),
cleaned AS (
    SELECT source_name, load_stamp, count_if(NOT accepted) AS rejected, count_if(accepted) AS rows_out,
           count_if(accepted AND load_stamp > first_stamp) AS "matched",
           count_if(accepted AND load_stamp = first_stamp) AS inserted
    FROM (SELECT *, min(load_stamp) FILTER (accepted) OVER (PARTITION BY source_name, key) AS first_stamp FROM keyed)
    GROUP BY ALL
),
codes (source_name, load_stamp, wrong_length_codes) AS (
    SELECT 'transactions', load_stamp, count(*) FILTER (accepted AND length(upc) <> 10) FROM transactions GROUP BY ALL
    UNION ALL
    SELECT 'products', load_stamp, count(*) FILTER (accepted AND length(upc) <> 10) FROM products GROUP BY ALL
    UNION ALL
    SELECT 'promotions', load_stamp, count(*) FILTER (accepted AND length(upc) <> 10) FROM promotions GROUP BY ALL
),
loads (source_name, load_stamp, rows_in) AS (
    SELECT 'transactions', load_stamp, count(*) FROM raw_transactions GROUP BY ALL
    UNION ALL SELECT 'products', load_stamp, count(*) FROM raw_products GROUP BY ALL
    UNION ALL SELECT 'promotions', load_stamp, count(*) FROM raw_promotions GROUP BY ALL
),
stored AS (
    SELECT l.source_name, l.load_stamp
    FROM loads l JOIN keyed k ON k.source_name = l.source_name AND k.load_stamp <= l.load_stamp AND k.accepted
    QUALIFY k.load_stamp = max(k.load_stamp) OVER (PARTITION BY l.source_name, l.load_stamp, key)
),
counts AS (
    SELECT *, rows_in - rejected - rows_out AS duplicates,
           (SELECT count(*) FROM stored s WHERE (s.source_name, s.load_stamp) = (l.source_name, l.load_stamp))
               AS table_rows
    FROM loads l JOIN cleaned USING (source_name, load_stamp) JOIN codes USING (source_name, load_stamp)
),
null_counts (source_name, measure, load_stamp, column_name, figure) AS (
    SELECT 'transactions', 'nulls_in', * FROM (
        UNPIVOT (SELECT load_stamp, count_if(COLUMNS(* EXCLUDE (load_stamp)) IS NULL)
                 FROM raw_transactions GROUP BY ALL)
        ON COLUMNS(* EXCLUDE (load_stamp)))
    UNION ALL SELECT 'transactions', 'nulls_out', * FROM (
        UNPIVOT (SELECT load_stamp, count_if(accepted AND COLUMNS(* EXCLUDE (load_stamp, accepted)) IS NULL)
                 FROM transactions GROUP BY ALL)
        ON COLUMNS(* EXCLUDE (load_stamp)))
    UNION ALL SELECT 'products', 'nulls_in', * FROM (
        UNPIVOT (SELECT load_stamp, count_if(COLUMNS(* EXCLUDE (load_stamp)) IS NULL)
                 FROM raw_products GROUP BY ALL)
        ON COLUMNS(* EXCLUDE (load_stamp)))
    UNION ALL SELECT 'products', 'nulls_out', * FROM (
        UNPIVOT (SELECT load_stamp, count_if(accepted AND COLUMNS(* EXCLUDE (load_stamp, accepted)) IS NULL)
                 FROM products GROUP BY ALL)
        ON COLUMNS(* EXCLUDE (load_stamp)))
    UNION ALL SELECT 'promotions', 'nulls_in', * FROM (
        UNPIVOT (SELECT load_stamp, count_if(COLUMNS(* EXCLUDE (load_stamp)) IS NULL)
                 FROM raw_promotions GROUP BY ALL)
        ON COLUMNS(* EXCLUDE (load_stamp)))
    UNION ALL SELECT 'promotions', 'nulls_out', * FROM (
        UNPIVOT (SELECT load_stamp, count_if(accepted AND COLUMNS(* EXCLUDE (load_stamp, accepted)) IS NULL)
                 FROM promotions GROUP BY ALL)
        ON COLUMNS(* EXCLUDE (load_stamp)))
)
SELECT source_name, load_stamp, measure, column_name, figure::BIGINT AS figure FROM null_counts
UNION ALL
SELECT source_name, load_stamp, name, NULL, value::BIGINT
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source_name, load_stamp)))
