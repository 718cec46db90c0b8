WITH holders AS (
    SELECT commodity, list_distinct(list(nullif(household, -1))) AS households,
           list_distinct(list(nullif(basket, -1))) AS baskets
    FROM {{branded_lines}}
    GROUP BY commodity
)
SELECT a.commodity, b.commodity AS other_commodity, len(a.households) AS households,
       len(a.households) + len(b.households) - list_unique(a.households || b.households)::BIGINT AS shared_households,
       len(a.baskets) AS baskets,
       len(a.baskets) + len(b.baskets) - list_unique(a.baskets || b.baskets)::BIGINT AS shared_baskets
FROM holders a JOIN holders b ON a.commodity <> b.commodity
