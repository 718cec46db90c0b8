SELECT * EXCLUDE (load_stamp)
FROM {{winning_promotions}}
WHERE week BETWEEN 1 AND 104 AND geography IN (1, 2)
