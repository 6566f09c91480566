WITH offers AS (
    SELECT *, row_number() OVER () AS offer,
        (4 * (rank() OVER (PARTITION BY category ORDER BY price) - 1)
            // count(*) OVER (PARTITION BY category) + 1)::INT AS price_band
    FROM (SELECT DISTINCT asin, category, price FROM stored_products WHERE is_current AND price > 0)
)
SELECT category, price_band, count(DISTINCT offer) AS offer_count, min(price) AS min_price,
    max(price) AS max_price, ifnull(sum(review_count), 0)::BIGINT AS total_reviews,
    avg(average_rating) AS avg_rating
FROM offers LEFT JOIN stored_facts USING (asin)
GROUP BY category, price_band
