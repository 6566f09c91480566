SELECT strftime(date_value, '%Y-%m') AS year_month, category,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100 AS avg_review_rating,
    sum(review_count)::BIGINT AS total_reviews
FROM (
    SELECT *, round(average_rating * 100)::HUGEINT AS cents, (
        SELECT category FROM stored_products p
        WHERE p.asin = f.asin AND epoch_us(p.start_date) <= epoch_us(f.date_value)
            AND epoch_us(p.end_date) > epoch_us(f.date_value)
        ORDER BY p.start_date DESC, category LIMIT 1) AS category
    FROM stored_facts f
)
GROUP BY ALL
