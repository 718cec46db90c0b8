WITH visits AS (
    SELECT commodity, brand, household,
           day - lag(day) OVER (PARTITION BY commodity, brand, household ORDER BY day) AS gap
    FROM {{branded_lines}}
    WHERE dollar_sales > 0 AND household <> -1 AND day IS NOT NULL
    GROUP BY commodity, brand, household, day
)
SELECT commodity, brand, count(DISTINCT household) AS buyers,
       count(DISTINCT household) FILTER (gap IS NOT NULL) AS repeat_buyers, repeat_buyers / buyers AS repeat_rate,
       avg(gap) AS mean_gap_days, median(gap::DOUBLE) AS median_gap_days
FROM visits
GROUP BY commodity, brand
