WITH RECURSIVE bought AS (
    SELECT store, commodity, household, list(DISTINCT upc) AS upcs
    FROM {{branded_lines}}
    WHERE dollar_sales > 0 AND household <> -1 AND store <> -1
    GROUP BY ALL
),
picks (store, commodity, picked, added_households) AS (
    SELECT DISTINCT store, commodity, []::VARCHAR[], 0::BIGINT FROM bought
    UNION ALL
    SELECT store, commodity, list_append(picked, upc), count(*)
    FROM picks JOIN bought USING (store, commodity), unnest(upcs) AS each_product (upc)
    WHERE len(picked) < 10 AND NOT list_has_any(upcs, picked)
    GROUP BY store, commodity, picked, upc
    QUALIFY row_number() OVER (PARTITION BY store, commodity ORDER BY count(*) DESC, upc) = 1
)
SELECT store, commodity, len(picked)::INT AS pick_no, picked[-1] AS upc,
       count(*) FILTER (list_contains(upcs, picked[-1])) AS buyers, added_households,
       count(*) FILTER (list_has_any(upcs, picked)) / count(*) AS reach
FROM picks JOIN bought USING (store, commodity)
WHERE len(picked) > 0
GROUP BY store, commodity, picked, added_households
