-- uses: parsed_reviews
SELECT row_index, review_day AS date_value, year(review_day) AS year_num, month(review_day) AS month_num
FROM parsed_reviews
