-- uses: upsert_review_fact
SELECT reviewerid, asin, date_value, unixreviewtime, average_rating, review_count, start_date
FROM upsert_review_fact
