SELECT * EXCLUDE (load_stamp)
FROM raw_promotions
WHERE week > (SELECT week_mark FROM {{marks_in_force}})
