-- uses: parsed_reviews
SELECT row_index, strftime(review_day, '%Y-%m') AS year_month FROM parsed_reviews
