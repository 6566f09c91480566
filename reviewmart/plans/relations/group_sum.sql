SELECT asin, sum(review_count)::BIGINT AS total_reviews FROM stored_facts GROUP BY asin
