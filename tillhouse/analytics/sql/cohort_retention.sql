WITH lines AS (
    SELECT household, dollar_sales, (day + 27) // 28 AS period_no,
           min((day + 27) // 28) OVER (PARTITION BY household) AS cohort
    FROM {{silver_transactions}}
    WHERE household <> -1 AND day IS NOT NULL
),
cohorts AS (SELECT cohort, count(DISTINCT household) AS cohort_size FROM lines GROUP BY cohort)
SELECT cohort, period_no - cohort AS periods_since, count(DISTINCT household) AS active_households, cohort_size,
       active_households / cohort_size AS retention, sum(dollar_sales)::DECIMAL(22, 2) AS dollar_sales
FROM lines JOIN cohorts USING (cohort)
GROUP BY cohort, period_no, cohort_size
