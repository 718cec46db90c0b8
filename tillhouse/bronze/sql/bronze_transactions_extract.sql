SELECT * EXCLUDE (load_stamp, day_number)
FROM {{raw_lines_with_day_number}}
WHERE day_number > (SELECT day_mark FROM {{marks_in_force}})
