SELECT count(DISTINCT reviewerid) AS reviewer_count FROM raw_reviews
