-- uses: parsed_reviews
SELECT row_index, stars AS overall FROM parsed_reviews
