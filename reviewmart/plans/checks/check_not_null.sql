-- uses: preprocess_metadata
SELECT table_name, row_id, column_name
FROM (
    SELECT 'raw_reviews' AS table_name, row_index AS row_id,
        unnest(['reviewerid', 'asin', 'overall', 'unixreviewtime', 'reviewtime']) AS column_name,
        unnest([reviewerid, asin, overall::VARCHAR, unixreviewtime, reviewtime]) AS value
    FROM raw_reviews
    UNION ALL
    SELECT 'raw_metadata', record_id, unnest(['metadataid', 'asin']), unnest([metadataid, asin])
    FROM preprocess_metadata
)
WHERE value IS NULL
