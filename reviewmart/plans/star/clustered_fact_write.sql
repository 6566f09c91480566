SELECT date_value, count(*) AS fact_rows, count(DISTINCT asin) AS product_count,
    sum(review_count)::BIGINT AS total_reviews, min(asin) AS first_asin, max(asin) AS last_asin
FROM stored_facts
GROUP BY date_value
