WITH promotions AS {{placed_promotions}}, sales AS {{weekly_shelf_sales}},
every_week AS (SELECT upc, store, unnest(range(1, 105)) AS week FROM (SELECT DISTINCT upc, store FROM promotions)),
baselines AS (
    SELECT upc, store, avg(coalesce(units, 0)) AS baseline
    FROM (SELECT * FROM every_week ANTI JOIN promotions USING (upc, store, week))
    LEFT JOIN sales USING (upc, store, week)
    GROUP BY upc, store
)
SELECT feature_desc, display_desc, count(*) AS promotions, sum(coalesce(s.units, 0))::BIGINT AS units,
       sum(baseline) AS baseline_units, sum(coalesce(s.units, 0)) / nullif(sum(baseline), 0) AS lift
FROM promotions JOIN baselines USING (upc, store) LEFT JOIN sales s USING (upc, store, week)
GROUP BY feature_desc, display_desc
