-- uses: labelled_facts
SELECT year_month, brand,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100 AS avg_review_rating,
    sum(review_count)::BIGINT AS total_reviews
FROM labelled_facts
GROUP BY ALL
