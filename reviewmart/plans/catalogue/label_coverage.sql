WITH today AS (SELECT * FROM stored_products WHERE is_current)
SELECT strftime(date_value, '%Y-%m') AS year_month, sum(review_count)::BIGINT AS total_reviews,
    sum(if(NOT known, review_count, 0))::BIGINT AS unknown_product_reviews,
    sum(if(known AND NOT open, review_count, 0))::BIGINT AS closed_product_reviews,
    sum(if(unmapped, review_count, 0))::BIGINT AS unmapped_category_reviews,
    sum(if(placeholder, review_count, 0))::BIGINT AS placeholder_brand_reviews
FROM (
    SELECT *, asin IN (SELECT asin FROM stored_products) AS known, asin IN (SELECT asin FROM today) AS open,
        asin IN (SELECT asin FROM today WHERE category = 'Not Mapped') AS unmapped,
        asin IN (SELECT asin FROM today
            WHERE regexp_matches(lower(brand), 'not mapped|unknown|generic')) AS placeholder
    FROM stored_facts
)
GROUP BY ALL
