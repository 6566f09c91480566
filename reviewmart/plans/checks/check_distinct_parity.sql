-- uses: stage_reviews, stage_metadata, preprocess_metadata
SELECT 'raw_reviews' AS table_name, count(DISTINCT reviewerid) AS distinct_count FROM raw_reviews
HAVING distinct_count <> (FROM stage_reviews SELECT count(DISTINCT reviewerid))
UNION ALL
SELECT 'raw_metadata', count(DISTINCT metadataid) AS distinct_count FROM preprocess_metadata
HAVING distinct_count <> (FROM stage_metadata SELECT count(DISTINCT metadataid))
