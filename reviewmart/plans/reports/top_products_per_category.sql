SELECT category, review_year,
    (row_number() OVER (PARTITION BY category, review_year ORDER BY total_reviews DESC, asin))::INT AS place,
    asin, total_reviews, avg_rating
FROM (
    SELECT category, year(date_value)::INT AS review_year, asin,
        sum(review_count)::BIGINT AS total_reviews, avg(average_rating) AS avg_rating
    FROM stored_facts JOIN (SELECT DISTINCT asin, category FROM stored_products WHERE is_current) USING (asin)
    GROUP BY ALL
)
QUALIFY place <= 10
