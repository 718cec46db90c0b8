WITH RECURSIVE lines AS (SELECT * FROM {{silver_transactions}} WHERE store <> -1 AND day IS NOT NULL),
days AS (
    SELECT store, day, count(*) AS line_count, day - lag(day) OVER (PARTITION BY store ORDER BY day) > 7 AS resumes
    FROM lines
    GROUP BY store, day
),
stretches AS (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY store ORDER BY day) AS stretch FROM days),
stores AS (
    SELECT store, coalesce(min(day) FILTER (regular), min(day)) AS first_day,
           coalesce(max(day) FILTER (regular), max(day)) AS last_day
    FROM (SELECT *, sum(line_count) OVER (PARTITION BY store, stretch) > 2 AS regular FROM stretches)
    GROUP BY store
),
main_stores AS (
    SELECT household, day, store
    FROM lines
    WHERE household <> -1
    GROUP BY household, day, store
    QUALIFY row_number() OVER (PARTITION BY household, day ORDER BY count(*) DESC, store) = 1
),
moves AS (SELECT *, lead(store) OVER (PARTITION BY household ORDER BY day) AS successor FROM main_stores),
successors AS (
    SELECT m.store, m.successor, count(DISTINCT m.household) AS moved_households
    FROM moves m JOIN stores closed ON closed.store = m.store JOIN stores opened ON opened.store = m.successor
    WHERE opened.first_day - closed.last_day BETWEEN -6 AND 28
      AND opened.first_day > closed.first_day AND opened.last_day > closed.last_day
    GROUP BY m.store, m.successor
    HAVING moved_households >= 3
    QUALIFY row_number() OVER (PARTITION BY m.store ORDER BY moved_households DESC, m.successor) = 1
),
paths (store, reached, steps) AS (
    SELECT store, store, 0 FROM stores
    UNION ALL
    SELECT p.store, s.successor, steps + 1 FROM paths p JOIN successors s ON s.store = p.reached
),
latest AS (SELECT store, arg_max(reached, steps) AS latest_number FROM paths GROUP BY store)
SELECT * EXCLUDE (latest_number), first(store) OVER (PARTITION BY latest_number ORDER BY first_day, store) AS site
FROM stores LEFT JOIN successors USING (store) JOIN latest USING (store)
