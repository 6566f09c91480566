WITH gaps AS (
    SELECT *, date_value - lag(date_value) OVER (PARTITION BY reviewerid ORDER BY date_value) AS gap
    FROM stored_facts
),
favourites AS (
    SELECT reviewerid, category AS favourite_category
    FROM stored_facts JOIN (SELECT DISTINCT asin, category FROM stored_products WHERE is_current) USING (asin)
    GROUP BY reviewerid, category
    QUALIFY row_number() OVER (PARTITION BY reviewerid ORDER BY count(*) DESC, category) = 1
)
SELECT reviewerid, sum(review_count)::BIGINT AS total_reviews, count(DISTINCT asin) AS product_count,
    min(date_value) AS first_day, max(date_value) AS last_day, nullif(max(gap), 0)::INT AS longest_gap_days,
    avg(average_rating) AS avg_rating, favourite_category
FROM gaps LEFT JOIN favourites USING (reviewerid)
GROUP BY reviewerid, favourite_category
