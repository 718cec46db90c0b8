WITH lines AS (
    SELECT *, min(day) OVER (PARTITION BY household, commodity, brand) AS trial_day
    FROM {{branded_lines}}
    WHERE dollar_sales > 0 AND household <> -1 AND day IS NOT NULL
),
trials AS (
    SELECT commodity, brand, max(coupon) FILTER (day = trial_day) = 1 AS with_coupon,
           min(coupon) FILTER (day - trial_day BETWEEN 1 AND 91) AS repeat_coupon
    FROM lines
    WHERE trial_day <= 637
    GROUP BY household, commodity, brand
)
SELECT commodity, brand, with_coupon, count(*) AS triers, count(repeat_coupon) AS repeaters,
       count(*) FILTER (repeat_coupon = 0) AS plain_repeaters, repeaters / triers AS repeat_rate
FROM trials
GROUP BY commodity, brand, with_coupon
