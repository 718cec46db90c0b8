WITH marks AS {{marks_in_force}},
dated AS {{raw_lines_with_day_number}},
unseen AS (
    SELECT * EXCLUDE (load_stamp) FROM dated WHERE day_number > (SELECT day_mark - 14 FROM marks)
    EXCEPT
    SELECT * EXCLUDE (load_stamp) FROM dated WHERE load_stamp <= (SELECT saved_stamp FROM marks)
)
SELECT * EXCLUDE (day_number), day_number <= (SELECT day_mark FROM marks) AS is_late
FROM unseen
