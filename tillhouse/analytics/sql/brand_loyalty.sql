WITH spending AS (
    SELECT commodity, brand, sum(dollar_sales) AS spent, sum(sum(dollar_sales)) OVER shopper AS requirement,
           count(*) OVER shopper AS brands, row_number() OVER (shopper ORDER BY sum(dollar_sales) DESC, brand) AS place
    FROM {{branded_lines}}
    WHERE dollar_sales > 0 AND household <> -1
    GROUP BY household, commodity, brand
    WINDOW shopper AS (PARTITION BY household, commodity)
)
SELECT commodity, brand, count(*) AS buyers, count(*) FILTER (place = 1) AS first_choice_buyers,
       count(*) FILTER (brands = 1) AS sole_buyers, sum(spent)::DOUBLE / sum(requirement) AS share_of_requirements
FROM spending
GROUP BY commodity, brand
