SELECT DISTINCT * EXCLUDE (accepted)
FROM {{filled_line_loads}}
WHERE accepted
QUALIFY load_stamp = max(load_stamp) OVER (PARTITION BY day, time_of_transaction, store, household, basket, upc)
