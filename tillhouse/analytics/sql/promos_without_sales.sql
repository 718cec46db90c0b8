WITH sales AS {{weekly_shelf_sales}}
SELECT upc, store, week, feature_desc, display_desc,
       (SELECT coalesce(sum(line_count), 0) FROM sales s WHERE s.store = p.store AND s.week = p.week)::BIGINT
           AS store_lines,
       (SELECT max(s.week) FROM sales s WHERE s.upc = p.upc AND s.store = p.store AND s.week < p.week) AS last_sold_week
FROM {{placed_promotions}} p ANTI JOIN sales USING (upc, store, week)
