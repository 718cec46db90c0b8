-- The raw till lines with the number that their day spells.
SELECT *, CASE WHEN regexp_full_match(trim(day, ' '), '[0-9]{1,9}') THEN trim(day, ' ')::INT END AS day_number
FROM raw_transactions
