SELECT year_month, categories_name,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100 AS avg_review_rating,
    count(*) AS total_reviews
FROM (SELECT *, round(average_rating * 100)::HUGEINT AS cents FROM stored_facts)
    LEFT JOIN stored_categories USING (categories_id)
    LEFT JOIN stored_dates USING (date_id)
GROUP BY ALL
