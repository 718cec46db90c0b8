WITH timed AS (
    SELECT *, (day::BIGINT - 1) * 1440 + hour(time_of_transaction) * 60 + minute(time_of_transaction) AS at_minute
    FROM {{stream_silver_transactions}}
    WHERE day IS NOT NULL AND time_of_transaction IS NOT NULL AND household <> -1 AND store <> -1
),
gapped AS (
    SELECT *, at_minute - lag(at_minute) OVER (PARTITION BY household, store ORDER BY at_minute) AS gap FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY household, store ORDER BY at_minute) AS trip FROM gapped
)
SELECT household, store, min(at_minute) AS start_minute, max(at_minute) AS end_minute, count(*) AS line_count,
       count(DISTINCT nullif(basket, -1)) AS baskets, coalesce(sum(dollar_sales), 0)::DECIMAL(22, 2) AS dollar_sales
FROM numbered
GROUP BY household, store, trip
