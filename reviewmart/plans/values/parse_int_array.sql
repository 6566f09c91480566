-- uses: parsed_reviews
SELECT row_index, votes AS helpful FROM parsed_reviews
