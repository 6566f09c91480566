-- uses: parsed_reviews
SELECT row_index, date_trunc('month', review_day)::DATE AS month_start FROM parsed_reviews
