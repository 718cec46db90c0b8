WITH dated AS (SELECT store, day FROM {{silver_transactions}} WHERE day IS NOT NULL),
chain AS (SELECT day, count(*) AS line_count FROM dated GROUP BY day),
trading AS (SELECT day FROM chain WHERE 10 * line_count >= (SELECT median(line_count) FROM chain)),
open_days AS (
    SELECT store, day, count(*) AS line_count, lead(day) OVER (PARTITION BY store ORDER BY day) AS resumed
    FROM dated SEMI JOIN trading USING (day)
    WHERE store <> -1
    GROUP BY store, day
),
silences AS (
    SELECT o.store, o.day, o.line_count, o.resumed IS NULL AS ongoing,
           min(t.day) AS first_day, max(t.day) AS last_day, count(t.day) AS silent_days
    FROM open_days o LEFT JOIN trading t ON t.day > o.day AND t.day < coalesce(o.resumed, 2147483647)
    GROUP BY ALL
)
SELECT store, first_day, last_day,
       silent_days * median(line_count) OVER each_store
           / coalesce(median(silent_days + 1) FILTER (NOT ongoing) OVER each_store, 1) AS expected_lines,
       ongoing
FROM silences
WINDOW each_store AS (PARTITION BY store)
QUALIFY expected_lines >= 20
