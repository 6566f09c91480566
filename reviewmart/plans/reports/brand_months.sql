-- uses: labelled_facts
SELECT brand, date_trunc('month', date_value)::DATE AS month_start, count(*) AS pairs,
    sum(average_rating) AS stars, sum(review_count)::BIGINT AS reviews
FROM labelled_facts
WHERE real_brand
GROUP BY ALL
