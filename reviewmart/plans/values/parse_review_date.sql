-- uses: parsed_reviews
SELECT row_index, review_day AS reviewtime FROM parsed_reviews
