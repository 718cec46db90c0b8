WITH marks AS {{saved_marks}},
positioned AS (
    SELECT 'transactions' AS source_name, load_stamp, day_number AS place,
           coalesce((SELECT arg_max(day_mark, saved_stamp) FROM marks WHERE saved_stamp < load_stamp), 0) AS mark
    FROM {{raw_lines_with_day_number}}
    UNION ALL
    SELECT 'promotions', load_stamp, week,
           coalesce((SELECT arg_max(week_mark, saved_stamp) FROM marks WHERE saved_stamp < load_stamp), 0)
    FROM raw_promotions
)
SELECT source_name, load_stamp, mark, count(*) AS row_count, count(*) FILTER (place <= mark) AS late_rows,
       count(*) FILTER (place IS NULL) AS undated_rows, max(mark::BIGINT - place) FILTER (place <= mark) AS max_lag
FROM positioned
GROUP BY source_name, load_stamp, mark
