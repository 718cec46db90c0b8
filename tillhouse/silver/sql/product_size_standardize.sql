WITH tidied AS (
    SELECT s AS product_size,
           CASE WHEN contains(s, 'OUNCE') THEN replace(s, 'OUNCE', 'OZ')
                WHEN regexp_matches(s, '^(N|P|CR|SO) ') THEN replace(s, split_part(s, ' ', 1) || ' ', '')
                WHEN regexp_matches(s, 'KH#|CUST REQST|NO TAG') THEN 'N/A'
                WHEN s = 'GAL' THEN '128 OZ'
                WHEN contains(s, 'FL OZ') THEN replace(s, 'FL OZ', 'OZ')
                WHEN s IN ('##########', '', ' ') THEN 'N/A'
                ELSE s END AS tidy
    FROM (SELECT DISTINCT coalesce(product_size, 'N/A') AS s FROM raw_products)
),
numbered AS (
    SELECT *, trim(regexp_replace(tidy, '\s+', ' ', 'g'), ' ') AS t,
           regexp_extract_all(tidy, '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS n
    FROM tidied
),
weighed AS (
    SELECT product_size, tidy,
           CASE WHEN regexp_full_match(t, '\d+(\.\d+)? ?OZ( [A-Za-z]+)?|\d+( ?Z)?') THEN n[1]
                WHEN regexp_full_match(t, '\d+(\.\d+)? ?LB( \d+(\.\d+)? ?OZ)?') THEN 16 * n[1] + coalesce(n[2], 0)
                WHEN regexp_full_match(t, '\d+ \d+/\d+ ?OZ') AND n[3] > 0 THEN n[1] + n[2] / n[3]
           END AS size_oz
    FROM numbered
)
SELECT product_size, size_oz,
       coalesce(regexp_replace(printf('%.4f', round(size_oz, 4)), '0{1,3}$', '') || ' OZ',
                replace(regexp_replace(tidy, '\s+', ' ', 'g'), 'OZ.', 'OZ')) AS product_size_standardized
FROM weighed
