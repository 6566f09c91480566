-- uses: build_review_fact
SELECT strftime(date_value, '%Y-%m') AS year_month, category,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100 AS avg_review_rating,
    sum(review_count)::BIGINT AS total_reviews
FROM (SELECT *, round(average_rating * 100)::HUGEINT AS cents FROM build_review_fact)
    LEFT JOIN (SELECT asin, category FROM stored_products WHERE is_current) USING (asin)
GROUP BY ALL
