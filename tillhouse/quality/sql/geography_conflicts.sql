WITH lines AS {{silver_transactions}}
SELECT entity, entity_id, count(*) FILTER (geography = 1) AS lines_geography_1,
       count(*) FILTER (geography = 2) AS lines_geography_2,
       first(geography ORDER BY day DESC NULLS LAST, geography) AS kept_geography
FROM (
    SELECT 'household' AS entity, household AS entity_id, geography, day FROM lines
    UNION ALL SELECT 'store', store, geography, day FROM lines
)
GROUP BY entity, entity_id
HAVING count(DISTINCT geography) = 2
