-- One row with the marks that were saved last; zeros if there are none.
SELECT max(saved_stamp) AS saved_stamp, max(last_day) AS last_day, max(last_week) AS last_week,
       max(last_full_load) AS last_full_load,
       coalesce(max(day_mark), 0) AS day_mark, coalesce(max(week_mark), 0) AS week_mark
FROM (SELECT * FROM {{saved_marks}} ORDER BY saved_stamp DESC LIMIT 1)
