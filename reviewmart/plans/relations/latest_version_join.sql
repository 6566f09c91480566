-- uses: stored_versions, stage_metadata
SELECT * EXCLUDE (newest)
FROM stored_versions JOIN (
    SELECT asin, last(record_id ORDER BY delivered_at, record_id) AS record_id FROM stage_metadata GROUP BY asin
) USING (asin)
WHERE newest
