WITH lines AS {{silver_transactions}},
refunds AS (
    SELECT household, upc, day, count(*) AS refund_lines, sum(-dollar_sales)::DECIMAL(22, 2) AS refunded
    FROM lines
    WHERE dollar_sales < 0
    GROUP BY household, upc, day
)
SELECT r.*, (
    SELECT max(p.day) FROM lines p
    WHERE p.household = nullif(r.household, -1) AND p.upc = r.upc AND p.day <= r.day AND p.dollar_sales > 0
) AS purchase_day
FROM refunds r
