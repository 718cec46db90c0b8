WITH versions AS (
    SELECT upc, (row_number() OVER by_load)::INT AS version_no, product_description, commodity, brand, product_size,
           load_stamp AS valid_from, lead(load_stamp) OVER by_load AS valid_to
    FROM {{product_versions}}
    WINDOW by_load AS (PARTITION BY upc ORDER BY load_stamp)
)
SELECT v.*,
       count(l.upc) FILTER (l.load_stamp >= valid_from AND (valid_to IS NULL OR l.load_stamp < valid_to)) AS raw_lines
FROM versions v LEFT JOIN {{read_lines}} l ON l.upc = v.upc
GROUP BY ALL
