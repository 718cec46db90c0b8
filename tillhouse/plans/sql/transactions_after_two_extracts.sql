-- The till lines in bronze after a full extract of the earlier loads and a strict one of everything.
WITH dated AS (
    WITH raw_transactions AS (SELECT * FROM main.raw_transactions) SELECT * FROM {{raw_lines_with_day_number}}
),
earlier AS (SELECT * FROM dated WHERE load_stamp < (SELECT max(load_stamp) FROM dated))
SELECT * EXCLUDE (day_number) FROM earlier
UNION ALL
SELECT * EXCLUDE (day_number) FROM dated WHERE day_number > (SELECT coalesce(max(day_number), 0) FROM earlier)
