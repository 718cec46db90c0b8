WITH marks AS {{marks_in_force}}
SELECT 'last_day' AS mark_name, last_day AS old_value,
       greatest(day_mark, (SELECT max(day_number) FROM {{raw_lines_with_day_number}}))::VARCHAR AS new_value
FROM marks
UNION ALL
SELECT 'last_week', last_week, greatest(week_mark, (SELECT max(week) FROM raw_promotions))::VARCHAR
FROM marks
UNION ALL
SELECT 'last_full_load', last_full_load, coalesce((SELECT max(load_stamp) FROM raw_products), last_full_load, '')
FROM marks
