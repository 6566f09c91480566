-- uses: parsed_reviews
SELECT row_index, strftime(review_day, '%Y%m%d') AS date_id FROM parsed_reviews
