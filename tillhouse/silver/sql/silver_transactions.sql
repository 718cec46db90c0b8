SELECT DISTINCT * EXCLUDE (accepted, read_amount)
FROM {{filled_lines}}
WHERE accepted
