-- uses: feed_facts, scd2_initial_load
SELECT reviewer_rating_pk, reviewerid, asin, date_value, unixreviewtime, average_rating, review_count,
    strftime(date_value, '%Y-%m') AS year_month, title, abs(price) AS price, brand, category
FROM feed_facts LEFT JOIN scd2_initial_load USING (asin)
