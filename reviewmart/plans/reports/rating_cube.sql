-- uses: labelled_facts
SELECT grouping(review_year, category, brand)::INT AS rollup_level, review_year, category, brand,
    count(*) AS fact_rows, sum(review_count)::BIGINT AS total_reviews, avg(average_rating) AS avg_rating,
    sum(average_rating * review_count) / nullif(sum(review_count), 0) AS weighted_rating
FROM (SELECT *, year(date_value)::INT AS review_year FROM labelled_facts)
GROUP BY CUBE (review_year, category, brand)
HAVING count(*) > 0
