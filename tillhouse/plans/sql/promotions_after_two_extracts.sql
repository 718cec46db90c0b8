-- The promotion rows in bronze after a full extract of the earlier loads and a strict one of everything.
WITH earlier AS {{earlier_promotions}}
SELECT * FROM earlier
UNION ALL
SELECT * FROM main.raw_promotions WHERE week > (SELECT coalesce(max(week), 0) FROM earlier)
