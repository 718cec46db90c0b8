-- Every raw promotion row in silver's types and spelling.
SELECT printf('%010d', nullif(regexp_extract(upc, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT) AS upc,
       nullif(regexp_extract(store, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS store, week,
       trim(lower(coalesce(feature_desc, 'not specified')), ' ') AS feature_desc,
       trim(lower(coalesce(display_desc, 'not specified')), ' ') AS display_desc, geography, load_stamp
FROM raw_promotions
