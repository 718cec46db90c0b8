-- The promotions whose product and store are known.
SELECT * FROM {{silver_promotions}} WHERE upc IS NOT NULL AND store IS NOT NULL
