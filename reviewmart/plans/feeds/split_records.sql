-- Every received CSV record with its unquoted fields; null for a broken record.
SELECT *,
    CASE WHEN record_text <> '' AND regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+')
        THEN list_transform(
            regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
    END AS fields
FROM (SELECT 'reviews' AS feed, * FROM review_csv UNION ALL SELECT 'products', * FROM metadata_csv)
