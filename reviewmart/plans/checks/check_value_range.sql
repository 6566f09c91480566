-- uses: stage_reviews
SELECT reviewerid, asin, overall FROM stage_reviews WHERE overall NOT BETWEEN 1 AND 5
