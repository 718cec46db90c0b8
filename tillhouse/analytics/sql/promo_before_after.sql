WITH observations AS (
    SELECT upc, store, week, (least(week - start_week, 0) + greatest(week - end_week, 0))::INT AS week_offset
    FROM (SELECT *, unnest(range(start_week - 4, end_week + 5)) AS week FROM {{promo_spells}})
)
SELECT coalesce(commodity, 'Unknown') AS commodity, week_offset, count(*) AS observations,
       sum(coalesce(s.units, 0))::BIGINT AS units, avg(coalesce(s.units, 0)) AS mean_units
FROM observations
LEFT JOIN {{placed_promotions}} r USING (upc, store, week)
LEFT JOIN {{weekly_shelf_sales}} s USING (upc, store, week)
LEFT JOIN {{silver_products}} p USING (upc)
WHERE week_offset = 0 OR (week BETWEEN 1 AND 104 AND r.feature_desc IS NULL)
GROUP BY 1, 2
