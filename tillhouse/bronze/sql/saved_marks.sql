-- The marks of every watermark document, as written and as numbers.
SELECT *,
       CASE WHEN regexp_full_match(last_day, '[0-9]{1,9}') THEN last_day::INT ELSE 0 END AS day_mark,
       CASE WHEN regexp_full_match(last_week, '[0-9]{1,9}') THEN last_week::INT ELSE 0 END AS week_mark
FROM (
    SELECT saved_stamp,
           json_extract_string(doc, '$.transactions.last_day') AS last_day,
           json_extract_string(doc, '$.promotions.last_week') AS last_week,
           json_extract_string(doc, '$.products.last_full_load') AS last_full_load
    FROM (SELECT saved_stamp, CASE WHEN json_valid(doc_json) THEN doc_json END AS doc FROM watermark_docs)
)
