SELECT DISTINCT * EXCLUDE (row_index, delivered_at) FROM raw_reviews
