WITH flagged AS (
    SELECT *, lag(week) OVER (PARTITION BY upc, store ORDER BY week) IS DISTINCT FROM week - 1 AS starts
    FROM {{placed_promotions}}
),
spells AS (
    SELECT *, max(week) FILTER (starts) OVER (PARTITION BY upc, store ORDER BY week) AS start_week FROM flagged
)
SELECT upc, store, start_week, max(week) AS end_week, count(DISTINCT feature_desc) AS features,
       coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(dollar_sales), 0)::DECIMAL(22, 2) AS dollar_sales
FROM spells LEFT JOIN {{weekly_shelf_sales}} USING (upc, store, week)
GROUP BY upc, store, start_week
