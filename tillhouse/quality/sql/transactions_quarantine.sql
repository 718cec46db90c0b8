SELECT *, CASE WHEN NOT regexp_full_match(coalesce(trim(upc, ' '), ''), '[0-9]{1,18}') THEN 'upc'
               WHEN coupon IS NULL THEN 'coupon'
               WHEN coalesce(geography, 0) NOT IN (1, 2) THEN 'geography' END AS reason
FROM raw_transactions
WHERE reason IS NOT NULL
