-- uses: stage_reviews, stage_metadata, preprocess_metadata
SELECT * FROM (
    (SELECT 'raw_reviews' AS table_name, unnest(['reviewerid', 'asin']) AS column_name,
        unnest([reviewerid, asin]) AS key_value FROM raw_reviews
    EXCEPT
    SELECT 'raw_reviews', unnest(['reviewerid', 'asin']), unnest([reviewerid, asin]) FROM stage_reviews)
    UNION ALL
    (SELECT 'raw_metadata', unnest(['metadataid', 'asin']), unnest([metadataid, asin]) FROM preprocess_metadata
    EXCEPT
    SELECT 'raw_metadata', unnest(['metadataid', 'asin']), unnest([metadataid, asin]) FROM stage_metadata)
)
WHERE key_value IS NOT NULL
