-- The till lines in bronze after a full extract of the earlier loads and one of everything with a look-back.
WITH dated AS (
    WITH raw_transactions AS (SELECT * FROM main.raw_transactions) SELECT * FROM {{raw_lines_with_day_number}}
),
earlier AS (SELECT * EXCLUDE (load_stamp) FROM dated WHERE load_stamp < (SELECT max(load_stamp) FROM dated))
SELECT * FROM earlier
UNION ALL (
    SELECT * EXCLUDE (load_stamp) FROM dated WHERE day_number > (SELECT coalesce(max(day_number), 0) - 14 FROM earlier)
    EXCEPT
    SELECT * FROM earlier
)
