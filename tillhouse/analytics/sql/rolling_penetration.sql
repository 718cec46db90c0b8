WITH periods AS (
    SELECT DISTINCT commodity, household, end_week::INT AS end_week
    FROM {{branded_lines}} JOIN range(13, 105) ends (end_week) ON week BETWEEN end_week - 12 AND end_week
    WHERE household <> -1
),
active AS (SELECT end_week, count(DISTINCT household) AS active_households FROM periods GROUP BY end_week)
SELECT commodity, end_week, count(*) AS buyers, active_households, count(*) / active_households AS penetration
FROM periods JOIN active USING (end_week)
GROUP BY commodity, end_week, active_households
