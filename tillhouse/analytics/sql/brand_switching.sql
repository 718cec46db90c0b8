WITH choices AS (
    SELECT household, commodity, day, brand
    FROM {{branded_lines}}
    WHERE dollar_sales > 0 AND household <> -1 AND day IS NOT NULL
    GROUP BY household, commodity, day, brand
    QUALIFY row_number() OVER (PARTITION BY household, commodity, day ORDER BY sum(dollar_sales) DESC, brand) = 1
),
moves AS (
    SELECT household, commodity, brand AS from_brand,
           lead(brand) OVER (PARTITION BY household, commodity ORDER BY day) AS to_brand
    FROM choices
)
SELECT commodity, from_brand, to_brand, count(*) AS transitions, count(DISTINCT household) AS households,
       count(*) / sum(count(*)) OVER (PARTITION BY commodity, from_brand) AS probability
FROM moves
WHERE to_brand IS NOT NULL
GROUP BY commodity, from_brand, to_brand
