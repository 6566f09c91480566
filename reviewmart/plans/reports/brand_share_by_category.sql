-- uses: labelled_facts
SELECT *,
    total_reviews / nullif(sum(total_reviews) OVER (PARTITION BY review_year, category), 0) AS review_share,
    (rank() OVER (PARTITION BY review_year, category ORDER BY total_reviews DESC))::INT AS brand_rank
FROM (
    SELECT year(date_value)::INT AS review_year, category, brand, sum(review_count)::BIGINT AS total_reviews
    FROM labelled_facts WHERE category IS NOT NULL GROUP BY ALL
)
