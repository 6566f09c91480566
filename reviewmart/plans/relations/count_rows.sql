-- uses: stage_reviews
SELECT (FROM raw_reviews SELECT count(*)) AS feed_rows, count(*) AS accepted_rows FROM stage_reviews
