WITH split AS (
    SELECT line_id, file_name, line_text, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS pieces
    FROM raw_csv_lines
    WHERE line_text NOT IN (
        '', 'upc,dollar_sales,units,time_of_transaction,geography,week,household,store,basket,day,coupon')
),
unquoted AS (
    SELECT *, [nullif(CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END, '') FOR p IN pieces] AS f
    FROM split
),
checked AS (
    SELECT line_id, file_name,
           CASE WHEN len(f) = 11 AND array_to_string(pieces, ',') = line_text
                 AND regexp_full_match(coalesce(f[3], '0'), '[0-9]{1,9}')
                 AND regexp_full_match(coalesce(f[5], '0'), '[0-9]{1,9}')
                 AND regexp_full_match(coalesce(f[6], '0'), '[0-9]{1,9}')
                 AND coalesce(f[11], '0') IN ('0', '1') THEN f END AS f
    FROM unquoted
)
SELECT line_id, file_name, CASE WHEN f IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       f[1] AS upc, f[2] AS dollar_sales, f[3]::INT AS units, f[4] AS time_of_transaction, f[5]::INT AS geography,
       f[6]::INT AS week, f[7] AS household, f[8] AS store, f[9] AS basket, f[10] AS day, f[11] = '1' AS coupon
FROM checked
